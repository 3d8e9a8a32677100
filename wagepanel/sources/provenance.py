"""Source file fingerprints, used to detect tables that are stale relative to their raw inputs."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wagepanel.errors import StaleTableError
from wagepanel.operators.frames import union_by_name
from wagepanel.sources.waves import wave_name
from wagepanel.storage import (
    join_path,
    exists,
    read_text_line,
    table_path,
    write_text_line,
)


def compute_fingerprints(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> dict[str, int]:
    """Hash each table's file names, sizes and modification times without opening the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    file_hashes_df = union_by_name(
        reader.load(table_path(folder, name))
        .select(F.lit(name), file_hash)
        .toDF("table", "hash")
        for name in set(table_names)
    )
    return dict(file_hashes_df.groupBy("table").agg(F.bit_xor("hash")).collect())


def compute_wave_fingerprints(
    spark: SparkSession, data_dir: str, periods: Iterable[str]
) -> dict[str, int]:
    """Fingerprint the raw waves for the given periods. Call this before reading the waves."""
    return compute_fingerprints(spark, data_dir, map(wave_name, periods))


def write_source_fingerprints(
    spark: SparkSession, table_dir: str, fingerprints: Mapping[str, int]
) -> None:
    """Record the source wave fingerprints in the directory of a newly written table."""
    for name, fingerprint in fingerprints.items():
        write_text_line(spark, _fingerprint_path(table_dir, name), str(fingerprint))


def require_up_to_date(
    spark: SparkSession, table_dir: str, data_dir: str, periods: Sequence[str]
) -> None:
    """Raise if any period's raw wave in ``data_dir`` differs from the table's recorded source.

    This prevents inconsistent results between jobs that read the table and jobs that read the waves.
    """
    available_periods = [
        period
        for period in periods
        if exists(spark, table_path(data_dir, wave_name(period)))
    ]
    current = (
        compute_wave_fingerprints(spark, data_dir, available_periods)
        if available_periods
        else {}
    )
    changed = [
        name
        for name in current
        if read_text_line(spark, _fingerprint_path(table_dir, name))
        != str(current[name])
    ]
    if changed:
        raise StaleTableError(
            f"{table_dir} was not made from today's {sorted(changed)}; make it again"
        )


def _fingerprint_path(table_dir: str, wave: str) -> str:
    return join_path(table_dir, "_sources", wave)
