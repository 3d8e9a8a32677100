"""Column helpers that make no assumptions about the rest of the input schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count regex matches in ``text``. The default pattern counts words."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a variant of ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Flatten a struct into top-level columns of ``df``, replacing columns with the same names.

    The struct is expanded with a generator so that a later filter on a field does not recompute it.
    """
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct_column)
    field_names = struct_df.schema[temp_column].dataType.names
    return (
        struct_df.drop(*field_names)
        .select("*", F.inline(F.array(temp_column)))
        .drop(temp_column)
    )


def explode_slice_ids(num_slices: Column | str) -> Column:
    """Explode into one row per id in ``[0, num_slices)``. ``num_slices`` must be at least 1."""
    count = F.col(num_slices) if isinstance(num_slices, str) else num_slices
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
