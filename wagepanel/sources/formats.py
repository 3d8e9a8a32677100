"""Readers for person files, selected by file extension (case-insensitive).

A path may be a single file or a directory of part files with the same schema. Parquet, ORC and JSON
files are splittable. Multiline CSV, ``.sav`` and workbooks are not, so their part files are the
unit of parallelism and a large wave should be delivered in many parts.

Text formats are read as strings and then parsed according to the codebook. A truncated record, a
missing record delimiter or an unclosed quote fails the load with an error that names the file.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

import wagepanel
from wagepanel.codebook import FIELDS
from wagepanel.errors import MalformedFileError, UnsupportedFormatError
from wagepanel.functions.cells import quote_identifier, parse_double_string
from wagepanel.functions.json_lines import objects_to_end_of_line, only_object
from wagepanel.operators.frames import filter_without_pushdown, union_by_name
from wagepanel.session import run_concurrently
from wagepanel.sources import sav, xlsx
from wagepanel.sources.lookups import lookup_periods
from wagepanel.sources.waves import load_wave, resolve_required_names, with_lineage
from wagepanel.storage import require_exists

# RFC 4180: fields may contain delimiters, doubled quotes and line breaks.
CSV_DIALECT = {"header": "true", "escape": '"'}

# All part files must share a header, and every record must match its field count, including
# columns that are not selected.
_STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "columnPruning": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Maps the Spark JSON parser's output for non-finite numbers to equivalent numeric strings.
_NON_FINITE_REPLACEMENTS = {
    '"Infinity"': "1e999",
    '"-Infinity"': "-1e999",
    '"NaN"': "nan",
}

_MALFORMED_JSON_MESSAGE = "has a line that is not one JSON object"

_RAW_NAMES = [field.raw for field in FIELDS]

# Number of leading JSON lines sampled for columns. A missing required column triggers a full scan.
_SCHEMA_SAMPLE_LINES = 1_000


@dataclass(frozen=True)
class WaveFile:
    """A person file and its declared period.

    ``types`` gives the column types of a CSV or JSON file by name. Infinity literals are parsed as
    numbers only in columns declared as floating-point.
    ``one_line_per_row`` declares that no CSV field contains a line break, making files splittable.
    """

    path: str
    period: str
    types: StructType | None = None
    one_line_per_row: bool = False

    @property
    def name(self) -> str:
        """The base name of the path."""
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def suffix(self) -> str:
        """The lowercase file extension, including the dot."""
        return posixpath.splitext(self.name)[1].lower()

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the string columns declared as floating-point into doubles."""
        declared_types = {
            field.name.lower(): field.dataType for field in self.types or ()
        }

        def parse_column(name: str) -> Column:
            is_floating = isinstance(
                declared_types.get(name.lower()), DoubleType | FloatType
            )
            return F.expr(
                parse_double_string(quote_identifier(name))
                if is_floating
                else quote_identifier(name)
            )

        return df.select(*(parse_column(name).alias(name) for name in df.columns))


def load_wave_files(
    spark: SparkSession, files: Sequence[WaveFile], registry_df: DataFrame
) -> DataFrame:
    """Union the typed rows of all files, with lineage columns; raise on an unregistered period."""
    periods = lookup_periods(registry_df, (file.period for file in files))
    return union_by_name(
        with_lineage(
            load_wave(raw_df, file.period, file.name), file.name, periods[file.period]
        )
        for file, raw_df in read_wave_files(spark, files).items()
    )


def read_wave_files(
    spark: SparkSession, files: Sequence[WaveFile], check_first: bool = False
) -> dict[WaveFile, DataFrame]:
    """Read each file's raw rows. Raise on an unsupported extension or a missing file or column.

    A malformed JSON line fails the action that reads it. ``check_first`` detects it up front at the
    cost of an extra pass, for callers that write each file separately.
    """
    unsupported = [file.name for file in files if file.suffix not in _READERS]
    if unsupported:
        raise UnsupportedFormatError(
            f"no reader for {unsupported}; known are {list(_READERS)}"
        )
    readers = {**_READERS, ".json": partial(_read_json, check_first=check_first)}

    def read_file(file: WaveFile) -> DataFrame:
        require_exists(spark, file.path)
        raw_df = readers[file.suffix](spark, file)
        resolve_required_names(raw_df.columns, file.name)
        return raw_df

    return run_concurrently(spark, read_file, files)


def _read_csv(spark: SparkSession, file: WaveFile) -> DataFrame:
    _require_closed_quotes(spark, file)
    dialect = {**CSV_DIALECT, "multiLine": not file.one_line_per_row}
    header = spark.read.options(**dialect).csv(file.path).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.options(**dialect, **_STRICT_CSV_OPTIONS).csv(
        file.path, string_schema
    )
    parallelism = spark.sparkContext.defaultParallelism
    if not file.one_line_per_row and len(raw_df.inputFiles()) < parallelism:
        # A multiline CSV file is read by a single task, so repartition to parse values in parallel.
        raw_df = raw_df.repartition(parallelism)
    return file.typed(raw_df)


def _require_closed_quotes(spark: SparkSession, file: WaveFile) -> None:
    """Raise on an unclosed quote.

    Spark's parser treats everything after an unclosed quote in the last column as one valid field.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    counts_df = _read_lines(spark, file).select("part", quote_count.alias("quotes"))
    if not file.one_line_per_row:
        counts_df = counts_df.groupBy("part").agg(F.sum("quotes").alias("quotes"))
    if (
        malformed_path := counts_df.filter(F.col("quotes") % 2 == 1)
        .agg(F.min("part"))
        .first()[0]
    ):
        raise MalformedFileError(
            f"{unquote(malformed_path)} has a quote that is never closed"
        )


def _read_json(
    spark: SparkSession, file: WaveFile, check_first: bool = False
) -> DataFrame:
    """Read a JSON Lines file, in which each line may vary the case of its keys or omit some.

    A column exists if any line has it. If the leading lines contain all required columns, no schema
    scan is needed and the file is validated in the same pass that loads it.
    """
    lines_df = (
        _read_lines(spark, file)
        .filter(F.col("value").rlike(r"\S"))
        .withColumn("objects", objects_to_end_of_line(F.col("value"), "string", {}))
        .select("part", only_object(F.col("objects")).alias("object"))
    )
    can_skip_scan = not check_first and _sample_has_required_columns(lines_df)
    columns = _RAW_NAMES if can_skip_scan else _scan_json_columns(lines_df)
    key_indices = {
        name: (F.array_position("names", name) - 1).cast("int") for name in columns
    }
    parsed_df = _with_json_keys_and_values(_parse_json_strict(lines_df))
    raw_df = parsed_df.select(
        *(F.get("cells", index).alias(name) for name, index in key_indices.items())
    )
    return file.typed(raw_df.replace(_NON_FINITE_REPLACEMENTS))


def _with_json_keys_and_values(lines_df: DataFrame) -> DataFrame:
    """Add key and value arrays, reversed so lookups find the last occurrence of a duplicate key."""
    keys = F.transform(F.map_keys("object"), F.lower)
    values = F.map_values("object")
    return lines_df.withColumns({"names": F.reverse(keys), "cells": F.reverse(values)})


def _sample_has_required_columns(lines_df: DataFrame) -> bool:
    """Return whether the leading JSON lines are valid and together have every required column."""
    sample_rows = (
        _with_json_keys_and_values(lines_df).select("names").take(_SCHEMA_SAMPLE_LINES)
    )
    keys_per_line = [row.names for row in sample_rows]
    return None not in keys_per_line and set().union(*keys_per_line).issuperset(
        _RAW_NAMES
    )


def _scan_json_columns(lines_df: DataFrame) -> list[str]:
    """Return the required columns present in any JSON line; raise on a malformed line."""
    parsed_df = _with_json_keys_and_values(lines_df)
    malformed_path, line_count, *presence_flags = parsed_df.agg(
        F.min(F.when(F.col("names").isNull(), F.col("part"))),
        F.count("*"),
        *(F.bool_or(F.array_contains("names", name)) for name in _RAW_NAMES),
    ).first()
    if malformed_path:
        raise MalformedFileError(f"{unquote(malformed_path)} {_MALFORMED_JSON_MESSAGE}")
    return [
        name
        for name, is_present in zip(_RAW_NAMES, presence_flags)
        if is_present or not line_count
    ]


def _parse_json_strict(lines_df: DataFrame) -> DataFrame:
    """Return each line's object. A malformed line fails the read even if no field is selected."""
    # Escape literal plus signs in the path, which url_decode would otherwise turn into spaces.
    file_path = F.url_decode(F.replace("part", F.lit("+"), F.lit("%2B")))
    error_expr = F.raise_error(
        F.concat(file_path, F.lit(f" {_MALFORMED_JSON_MESSAGE}"))
    )
    objects_df = lines_df.select(F.coalesce("object", error_expr).alias("object"))
    return filter_without_pushdown(objects_df, F.col("object").isNotNull())


def _read_lines(spark: SparkSession, file: WaveFile) -> DataFrame:
    return spark.read.text(file.path).select(
        "value", F.col("_metadata.file_path").alias("part")
    )


def _read_binary(
    read_columns: Callable, spark: SparkSession, file: WaveFile
) -> DataFrame:
    """Decode each part file in its own task, keeping only the required columns."""

    def get_required_indices(source_path: str, header: Sequence[str]) -> list[int]:
        return [
            header.index(name)
            for name in resolve_required_names(header, source_path).values()
        ]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    for columns in read_columns(
                        content.as_py(), partial(get_required_indices, path)
                    ):
                        yield pa.RecordBatch.from_arrays(columns, _RAW_NAMES)
                except UnsupportedFormatError as exc:
                    raise UnsupportedFormatError(f"{path}: {exc}") from exc

    # Pickle the decoders by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(wagepanel)
    files_df = spark.read.format("binaryFile").load(file.path).select("path", "content")
    return files_df.mapInArrow(
        decode, ", ".join(f"{name} string" for name in _RAW_NAMES)
    )


_READERS: dict[str, Callable[[SparkSession, WaveFile], DataFrame]] = {
    ".parquet": lambda spark, file: spark.read.parquet(file.path),
    ".orc": lambda spark, file: spark.read.orc(file.path),
    ".csv": _read_csv,
    ".json": _read_json,
    ".sav": partial(_read_binary, sav.read_columns),
    ".xlsx": partial(_read_binary, xlsx.read_columns),
    ".xls": partial(_read_binary, xlsx.read_columns),
}
