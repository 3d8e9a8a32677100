"""What the person files hold and what the study does with it: columns, codes and periods."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A required column: its name in a person file, its name once loaded, and how it is read."""

    raw: str
    name: str
    kind: Literal["bigint", "int", "double", "code"]


# The questionnaire columns that the study needs, in the order in which they are loaded.
FIELDS = (
    Field("num_hogar", "num_hogar", "bigint"),
    Field("num_persona", "num_persona", "bigint"),
    Field("p05d01", "salario_mensual", "double"),
    Field("p02a03", "edad", "double"),
    Field("p05c07a", "antiguedad_anios_raw", "double"),
    Field("p05c07b", "antiguedad_meses_raw", "double"),
    Field("p05h01a", "horas_semanales", "double"),
    Field("p03a03a", "nivel_educativo", "code"),
    Field("p05c16", "categoria_ocupacional", "code"),
    Field("dominio", "dominio", "code"),
    Field("ocupados", "ocupado", "int"),
    Field("factor", "factor", "double"),
    Field("anio", "anio", "int"),
    Field("trimestre", "trimestre", "int"),
)

PERIOD = "periodo_archivo"
PERSON = ("num_hogar", "num_persona")
PERSON_KEY = (PERIOD, *PERSON)
ANSWERS = tuple(field.name for field in FIELDS if field.name not in PERSON)
LINEAGE_COLUMNS = ("archivo_origen", "anio_archivo", "trimestre_calendario")

# The type of each column that tables of loaded or delivered rows store.
COLUMN_TYPES = {
    PERIOD: "string",
    **{
        field.name: "string" if field.kind == "code" else field.kind for field in FIELDS
    },
    "antiguedad": "double",
    "archivo_origen": "string",
    "anio_archivo": "int",
    "trimestre_calendario": "int",
    "file_id": "bigint",
    "line_no": "bigint",
    "recibido": "timestamp",
}

SALARY = "salario_mensual"
NUMERIC_PREDICTORS = ("edad", "antiguedad", "horas_semanales")
CODE_PREDICTORS = ("nivel_educativo", "categoria_ocupacional", "dominio")
PREDICTORS = (*NUMERIC_PREDICTORS, *CODE_PREDICTORS)
MEASURES = (SALARY, *NUMERIC_PREDICTORS)

# The codes that the questionnaire lists, and what stands in for a missing or unlisted one.
# Schooling "0" means no schooling and is a real answer.
VALID_CODES = {
    "nivel_educativo": ("0", "1", "2", "3", "4", "5", "6", "7"),
    "dominio": ("1", "2", "3"),
}
UNKNOWN = "DESCONOCIDO"

# The waves of the study in calendar order. Models learn from one year and are tested on the next.
PERIODS = ("2025T1", "2025T2", "2025T3", "2025T4", "2026T1")
TRAINING_YEAR = 2025
TEST_YEAR = 2026
YEARS = (TRAINING_YEAR, TEST_YEAR)

# The group label of a subtotal, and the seed of every random draw.
TOTAL = "total"
SEED = 42


def build_ddl_schema(columns: Iterable[str]) -> str:
    """The DDL schema of a table with the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def parse_period_year(period: str) -> int:
    """The year in a period's name: 2025 for ``2025T3``."""
    return int(period.partition("T")[0])


def get_periods_for_years(*years: int) -> tuple[str, ...]:
    """The study's periods that fall in the given years."""
    return tuple(period for period in PERIODS if parse_period_year(period) in years)
