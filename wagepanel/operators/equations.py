"""Linear salary models represented as coefficients by term, either set manually or fitted."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.operators.frames import collect_bounded, create_local_df
from wagepanel.storage import write_table

INTERCEPT = "intercepto"

_SCHEMA = "termino string, coeficiente double"


def indicator_term(column: str, code: str) -> str:
    """Return the name of the indicator term for ``code`` in ``column``, such as ``dominio=2``."""
    return f"{column}={code}"


@dataclass(frozen=True)
class WageEquation:
    """Coefficients keyed by term: the intercept, a numeric predictor or an indicator.

    The term names define the categorical encoding. A code without a term contributes zero.
    """

    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the predicted salary as a column expression needing no join or model runtime."""
        # A fixed summation order keeps floating-point results identical after saving and loading.
        terms = sorted(
            self.coefficients, key=lambda term: (term != INTERCEPT, "=" in term, term)
        )
        return sum(
            (self.coefficients[term] * _value(term) for term in terms), F.lit(0.0)
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted salary as ``output_col`` to a batch or streaming DataFrame."""
        return df.withColumn(output_col, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the equation as a table of terms, overwriting any existing one."""
        write_table(
            create_local_df(spark, self.coefficients.items(), _SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WageEquation":
        """Load the equation that ``save`` wrote to ``path``."""
        return cls(
            dict(collect_bounded(spark.read.schema(_SCHEMA).parquet(path), path))
        )


def _value(term: str) -> Column:
    if term == INTERCEPT:
        return F.lit(1.0)
    column, is_indicator, code = term.partition("=")
    return (
        F.col(column).eqNullSafe(code).cast("double") if is_indicator else F.col(column)
    )
