"""Import person files into an input directory so that slow formats are decoded only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wagepanel.errors import InputError
from wagepanel.operators.audits import count_records
from wagepanel.session import run_concurrently
from wagepanel.sources.formats import WaveFile, read_wave_files
from wagepanel.sources.lookups import (
    REGISTRY_TABLE,
    read_period_registry,
    lookup_periods,
    build_study_calendar,
)
from wagepanel.sources.waves import wave_name, parse_numeric_columns
from wagepanel.storage import exists, is_subpath, staged, table_path, write_table


def import_waves(
    spark: SparkSession, files: Sequence[WaveFile], data_dir: str, replace: bool = False
) -> DataFrame:
    """Write person files of any supported format as Parquet waves; return their record counts.

    The import fails if a wave already exists, unless ``replace`` is set. If ``data_dir`` has no
    period registry, one is created from the study calendar.
    """
    target_paths = {
        file: table_path(data_dir, wave_name(file.period)) for file in files
    }
    _check_destinations(spark, target_paths, replace)
    registry_path = table_path(data_dir, REGISTRY_TABLE)
    has_registry = exists(spark, registry_path)
    registry_df = (
        read_period_registry(spark, data_dir)
        if has_registry
        else build_study_calendar(spark)
    )
    lookup_periods(registry_df, (file.period for file in files))
    raw_dfs = read_wave_files(spark, files, check_first=True)

    def write_wave(file: WaveFile) -> DataFrame:
        wave_df = parse_numeric_columns(raw_dfs[file], file.name)
        # Stage the data so the file is read in full before an existing wave is overwritten.
        return write_table(
            staged(wave_df) if exists(spark, target_paths[file]) else wave_df,
            target_paths[file],
        )

    if not has_registry:
        write_table(registry_df.coalesce(1), registry_path)
    written_dfs = run_concurrently(spark, write_wave, files)
    return count_records(
        {file.period: wave_df for file, wave_df in written_dfs.items()}
    )


def _check_destinations(
    spark: SparkSession, target_paths: Mapping[WaveFile, str], replace: bool
) -> None:
    if len(set(target_paths.values())) < len(target_paths):
        raise InputError("each period takes one file, or one folder of part files")
    if any(
        is_subpath(spark, file.path, target)
        for file in target_paths
        for target in target_paths.values()
    ):
        raise InputError(
            "a file to import lies in a table that the import would replace"
        )
    if not replace and (
        existing_paths := [
            target for target in target_paths.values() if exists(spark, target)
        ]
    ):
        raise InputError(
            f"{existing_paths} already exist; ask for them to be replaced if that is meant"
        )
