"""Streaming jobs that process delivery lines as they arrive.

Each ``*_job`` builds a job that can run continuously; each ``stream_*`` processes all available data
and returns the output table. Both resume from the checkpoint when given the same ``output_dir``.

Lines from uncatalogued files stay pending and are processed by the first micro-batch after the file
is catalogued, whether or not they are redelivered.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.codebook import ANSWERS, PERSON, PERSON_KEY, build_ddl_schema
from wagepanel.functions.expressions import all_not_null
from wagepanel.operators.frames import filter_without_pushdown
from wagepanel.operators.joins import join_skew_aware
from wagepanel.operators.population import RULES, harmonise, passes_rules
from wagepanel.sources import deliveries
from wagepanel.sources.deliveries import DESTINATION, LINE_KEY, LINES_SCHEMA
from wagepanel.sources.prepared import PREPARED_COLUMNS
from wagepanel.storage import join_path, resolve_output_folder
from wagepanel.streaming.jobs import StreamJob, read_table_stream, checkpoint_path
from wagepanel.streaming.tables import AppendTable, UpsertTable

__all__ = ["stream_prepare_deliveries", "stream_latest_records"]

_PREPARED = "prepared_deliveries"
_LATEST = "latest_records"
_PREPARED_LINE_COLUMNS = (*LINE_KEY, *PREPARED_COLUMNS)

_MAX_FILE_RANGES = 32


def stream_prepare_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the wage earners from all lines delivered so far, deduplicated by line key."""
    return preparation_job(
        spark, data_dir, resolve_output_folder(spark, output_dir, "stream")
    ).catch_up()


def stream_latest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the most recently received record per person and quarter, regardless of line order."""
    job = latest_records_job(
        spark, data_dir, resolve_output_folder(spark, output_dir, "stream")
    )
    return job.catch_up()


def prepared_deliveries(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the ``preparation_job`` output table, partitioned into valid and quarantined rows."""
    schema = f"{build_ddl_schema(_PREPARED_LINE_COLUMNS)}, motivo string, line_text string, {DESTINATION} string"
    return AppendTable(spark, join_path(output_dir, _PREPARED), schema, [DESTINATION])


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return lines rejected by ``preparation_job`` or pending because their file is uncatalogued."""
    rejected_df = deliveries.quarantined_part(
        prepared_deliveries(spark, output_dir).read()
    )
    pending_df = _pending_lines_table(spark, output_dir, _PREPARED).last()
    unlisted_df = pending_df.withColumn("motivo", F.lit(deliveries.UNLISTED))
    return rejected_df.unionByName(unlisted_df, allowMissingColumns=True)


def preparation_job(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Build a job that appends wage earners to ``prepared_deliveries`` and quarantines invalid lines.

    Lines can be redelivered at any time, so they are deduplicated against the output table. A
    streaming ``dropDuplicates`` could never expire its state, and would shuffle all copies of a
    line to a single task.
    """
    table = prepared_deliveries(spark, output_dir)

    def append_batch(
        lines_df: DataFrame, catalogue_df: DataFrame, batch_id: int
    ) -> None:
        file_filter = _build_file_range_filter(lines_df)
        parsed_df = harmonise(
            deliveries.parse_lines(lines_df, catalogue_df.filter(file_filter))
        )
        filtered_df = filter_without_pushdown(
            parsed_df, F.col("motivo").isNotNull() | passes_rules(RULES)
        )
        output_df = deliveries.with_destination(
            filtered_df.select(*_PREPARED_LINE_COLUMNS, "motivo", "line_text")
        )
        if previous_batches := table.batches(before=batch_id):
            # Semi-join the table on the batch's keys first so both joins can broadcast a small batch.
            existing_df = table.read_batches(previous_batches).filter(file_filter)
            join_keys = list(LINE_KEY)
            duplicates_df = existing_df.join(
                lines_df.select(join_keys).distinct(), join_keys, "left_semi"
            )
            output_df = output_df.join(duplicates_df, join_keys, "left_anti")
        table.write(output_df, batch_id)

    def read_output() -> DataFrame:
        return deliveries.loaded_part(table.read())

    return _build_catalogued_lines_job(
        spark, data_dir, output_dir, _PREPARED, append_batch, read_output
    )


def latest_records_job(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    """Build a job that upserts delivered rows into ``latest_records``.

    Selecting each person's latest record is idempotent and order-independent, so the stream is
    stateless.
    """
    columns = (*PERSON_KEY, *ANSWERS, *LINE_KEY, "recibido")
    changelog = AppendTable(
        spark, join_path(output_dir, _LATEST), build_ddl_schema(columns)
    )
    table = UpsertTable(changelog, PERSON_KEY, deliveries.RECENCY)

    def upsert_batch(
        lines_df: DataFrame, catalogue_df: DataFrame, batch_id: int
    ) -> None:
        parsed_df = deliveries.parse_lines(
            lines_df, catalogue_df.filter(_build_file_range_filter(lines_df))
        ).select(*columns)
        table.write(filter_without_pushdown(parsed_df, all_not_null(PERSON)), batch_id)

    return _build_catalogued_lines_job(
        spark, data_dir, output_dir, _LATEST, upsert_batch, table.read
    )


def _build_catalogued_lines_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    store: Callable[[DataFrame, DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes catalogued lines and the current catalogue to ``store``, deferring the rest."""
    pending_table = _pending_lines_table(spark, output_dir, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalogue_df = deliveries.checked_files(batch_df.sparkSession, data_dir)
        listed_files_df = catalogue_df.select("file_id", F.lit(True).alias("listed"))
        lines_df = batch_df.unionByName(pending_table.last(before=batch_id))
        lines_df = join_skew_aware(lines_df, listed_files_df, ["file_id"], "left")
        store(lines_df.filter("listed").drop("listed"), catalogue_df, batch_id)
        pending_table.write(
            lines_df.filter("listed IS NULL").drop("listed").distinct(), batch_id
        )

    stream_df = read_table_stream(spark, data_dir, "delivery_lines", LINES_SCHEMA)
    return StreamJob(
        stream_df, "append", process_batch, read, checkpoint_path(output_dir, name)
    )


def _pending_lines_table(
    spark: SparkSession, output_dir: str, name: str
) -> AppendTable:
    """Return the pending lines table. Each batch is a full snapshot, so only the latest applies."""
    return AppendTable(spark, join_path(output_dir, "waiting", name), LINES_SCHEMA)


def _build_file_range_filter(lines_df: DataFrame) -> Column:
    """Build a predicate on a few ``file_id`` ranges so Parquet scans can skip unrelated deliveries.

    An old, redelivered line adds its own range, which avoids scanning all the history in between.
    """
    min_id, max_id = lines_df.agg(F.min("file_id"), F.max("file_id")).first()
    bucket = F.width_bucket("file_id", F.lit(min_id), F.lit(max_id), _MAX_FILE_RANGES)
    id_ranges = (
        lines_df.groupBy(bucket).agg(F.min("file_id"), F.max("file_id")).collect()
    )
    return reduce(
        or_,
        (F.col("file_id").between(*bounds) for _, *bounds in id_ranges),
        F.lit(False),
    )
