"""Check that streaming results match batch results across micro-batch boundaries and restarts."""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import panels
from tests.checks import (
    assert_matches_sql,
    assert_approx_quantile,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from wagepanel.errors import LostCheckpointError
from wagepanel.operators.frames import create_local_df
from wagepanel.plans.common_sql import POPULATION_CTES, build_query
from wagepanel.streaming import deliveries, deliveries_sql, fieldwork, fieldwork_sql
from wagepanel.streaming.tables import AppendTable, UpsertTable

WEEKLY_SALARIES = build_query(
    POPULATION_CTES,
    """
    SELECT date_trunc('week', make_timestamp(epoch_us(fecha_entrevista)))::DATE, dominio,
           list(salario_mensual)
    FROM test WHERE fecha_entrevista IS NOT NULL GROUP BY ALL""",
)


def run_stream_with_restart(spark, job, table, tmp_path):
    """Stream a table's rows in random order as three files, simulating a crash after the second.

    Each file has an older mtime than the previous one. Return the final result and input directory.
    """
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    panels.write_panel(
        data_dir, panels.make_dirty_skewed_waves(), **panels.make_edge_case_deliveries()
    )
    path = data_dir / f"{table}.parquet"
    rows = pq.read_table(path)
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    path.unlink()
    path.mkdir()
    for batch_id in range(3):
        pq.write_table(
            rows.take(shuffled_indices[batch_id::3]), path / f"{batch_id}.parquet"
        )
        os.utime(path / f"{batch_id}.parquet", (0, 1e9 - batch_id * 1e7))
        result_df = job(spark, str(data_dir), str(output_dir))
        if batch_id == 1:
            # Leave the batch written but uncommitted, so the next run has to replay it.
            (commits_dir,) = output_dir.rglob("commits")
            for name in ("1", ".1.crc"):
                (commits_dir / name).unlink()
    return result_df, str(data_dir)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            fieldwork.stream_exclusion_waterfall,
            "wave_2026t1",
            fieldwork_sql.WATERFALL_BY_AREA,
        ),
        (fieldwork.stream_duplicate_keys, "wave_2026t1", fieldwork_sql.FLAGGED_KEYS),
        (fieldwork.stream_error_monitor, "wave_2026t1", fieldwork_sql.DAILY_ERRORS),
        (
            deliveries.stream_latest_records,
            "delivery_lines",
            deliveries_sql.LATEST_RECORDS,
        ),
    ],
    ids=["waterfall", "duplicates", "errors", "latest"],
)
def test_stream_matches_batch_result_after_restart(spark, tmp_path, job, table, sql):
    assert_matches_sql(*run_stream_with_restart(spark, job, table, tmp_path), sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (deliveries.stream_prepare_deliveries, deliveries_sql.PREPARED_DELIVERIES),
        (deliveries.stream_latest_records, deliveries_sql.LATEST_RECORDS),
    ],
    ids=["prepared", "latest"],
)
def test_lines_arriving_before_file_metadata_are_not_dropped(spark, tmp_path, job, sql):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    panels.write_panel(data_dir, {})
    source_path = data_dir / "delivery_lines.parquet"
    source_path.unlink()
    source_path.mkdir()
    lines = [(1, number, panels.csv_line(num_persona=number)) for number in (1, 2, 3)]
    pq.write_table(panels.table("delivery_lines", lines), source_path / "early.parquet")
    assert job(spark, str(data_dir), output_dir).collect() == []

    manifest = panels.table(
        "delivery_files", [(1, "a.csv", "2025T1", panels.HEADER, panels.START)]
    )
    pq.write_table(manifest, data_dir / "delivery_files.parquet")
    pq.write_table(
        panels.table("delivery_lines", lines[:2]), source_path / "again.parquet"
    )
    result_df = job(spark, str(data_dir), output_dir)
    assert result_df.count() == 3
    assert_matches_sql(result_df, str(data_dir), sql)
    assert deliveries.read_quarantined_lines(spark, output_dir).collect() == []


def test_file_range_filter_stays_selective_with_late_arriving_line(spark):
    batch_df = create_local_df(spark, zip([3, 9000, 9001, 9005]), "file_id bigint")
    history_df = (
        spark.range(10_000)
        .toDF("file_id")
        .filter(deliveries._build_file_range_filter(batch_df))
    )
    assert {3, 9000, 9001, 9005} <= {row.file_id for row in history_df.collect()}
    assert history_df.count() <= 7


def test_weekly_medians_stay_within_error_bound(spark, tmp_path):
    job = fieldwork.stream_salary_medians
    medians_df, data_dir = run_stream_with_restart(spark, job, "wave_2026t1", tmp_path)
    expected = {
        row[:2]: row[2] for row in run_sql(data_dir, WEEKLY_SALARIES).fetchall()
    }
    actual = medians_df.collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        salaries = expected[row[:2]]
        assert (row.n, row.media) == pytest.approx(
            (len(salaries), sum(salaries) / len(salaries))
        )
        assert_approx_quantile(row.mediana, salaries, 0.5, 1e-3)


def test_running_job_is_readable_and_preserves_session_config(
    spark, small_panel, tmp_path
):
    original_conf = spark.conf.getAll
    job = fieldwork.duplicates_job(spark, small_panel, str(tmp_path))
    assert job.read().collect() == []
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        assert_matches_sql(job.read(), small_panel, fieldwork_sql.FLAGGED_KEYS)
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_low_cardinality_stream_uses_few_state_partitions(
    spark, small_panel, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    fieldwork.stream_exclusion_waterfall(spark, small_panel, str(tmp_path))
    assert len(list(tmp_path.rglob("state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_stream_for_new_quarter_starts_with_empty_source(spark, tmp_path):
    wave_dir = tmp_path / "data" / "wave_2026t2.parquet"
    wave_dir.mkdir(parents=True)
    args = spark, str(wave_dir.parent), str(tmp_path / "out"), "2026T2"
    assert fieldwork.stream_salary_medians(*args).collect() == []
    pq.write_table(
        panels.wave_table([panels.make_person_record()] * 2), wave_dir / "first.parquet"
    )
    medians_df = fieldwork.stream_salary_medians(*args)
    assert collect_rows(medians_df) == [(date(2025, 12, 29), "1", 2, 3000.0, 3000.0)]


def test_upserts_across_snapshots(spark, tmp_path):
    schema = "id int, version int, text string"
    changelog = AppendTable(spark, str(tmp_path), schema)
    table = UpsertTable(changelog, ["id"], ["version"], snapshot_every=2)
    batches = [
        [(1, 5, "first"), (1, 4, "older"), (None, 1, "no id")],
        [(1, 3, "late"), (2, 1, "added")],
        [(2, 2, "changed")],
        [(None, 2, "no id, changed"), (2, 1, "sent again")],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.write(create_local_df(spark, rows, schema), batch_id)
    expected = [(1, 5, "first"), (2, 2, "changed"), (None, 2, "no id, changed")]
    assert_same_rows(collect_rows(table.read()), expected)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_append_table_skips_uncommitted_batches_and_detects_lost_checkpoint(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(3):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert_same_rows(collect_rows(table.read()), [(0,), (1,)])
    with pytest.raises(LostCheckpointError):
        table.write(spark.range(3), 0)


def test_batch_write_does_not_list_previous_batches(spark, tmp_path, monkeypatch):
    changelog = AppendTable(spark, str(tmp_path), "id bigint")
    table = UpsertTable(changelog, ["id"])
    table.write(spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.setattr(
            AppendTable, "batches", lambda *_, **__: pytest.fail("listed the table")
        )
        for batch_id in (1, 2, 2):
            table.write(spark.range(batch_id, batch_id + 1), batch_id)
        assert collect_rows(changelog.last(before=2)) == [(1,)]
        with pytest.raises(LostCheckpointError):
            table.write(spark.range(1), 1)
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]
