"""Query plan properties that determine whether a job scales to 1000x the data volume."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows, get_executed_plan, rows_moved, collect_rows
from wagepanel import storage
from wagepanel.errors import InputError
from wagepanel.operators import joins
from wagepanel.operators.frames import MAX_LOCAL_ROWS, collect_bounded, latest_per_key
from wagepanel.plans import (
    diagnostics,
    exploration,
    features,
    ingest,
    quality,
    segmentation,
)
from wagepanel.sources.prepared import load_population

# The JVM does not JIT-compile methods larger than this many bytes; it interprets them.
MAX_JIT_METHOD_BYTES = 8000


def by_name(job):
    return job.__name__


@pytest.fixture
def skewed(spark):
    """Skewed rows: a third are duplicates with key 7, a third have null keys, the rest are uniform."""
    return spark.range(120_000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id DIV 10 END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def facts(spark):
    return spark.range(-1, 9000).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS fact"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    as_if_large, monkeypatch, skewed, facts, how
):
    # A small bitmap forces many Bloom filter false positives.
    monkeypatch.setattr(joins, "_BITMAP_BITS", 2**15)
    salted_df = joins.join_skew_aware(skewed, facts, ["key"], how)
    unsalted_df = joins.join_null_safe(skewed, facts, ["key"], how)
    checksums = F.count("*"), F.sum(F.hash(F.to_json(F.struct(*unsalted_df.columns))))
    assert salted_df.columns == unsalted_df.columns
    assert salted_df.agg(*checksums).first() == unsalted_df.agg(*checksums).first()


def test_hot_keys_are_distributed_across_partitions(
    as_if_large, configure, skewed, facts
):
    configure({"spark.sql.shuffle.partitions": "64"})
    joined_df = joins.join_skew_aware(skewed, facts, ["key"], "left")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 120_000 / 6


def test_bloom_filter_excludes_unmatched_rows_from_shuffle(skewed, facts):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(skewed, facts, ["key"])
    assert unmatched_df.filter("key IS NULL OR key < 9000").isEmpty()
    assert candidates_df.filter("key >= 9000").count() < 0.01 * unmatched_df.count()


def test_broadcasts_only_when_measured_size_is_below_threshold(
    configure, skewed, facts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    small_df = facts.filter("key < 50")
    assert "SortMergeJoin" not in get_executed_plan(
        joins.join_skew_aware(skewed, small_df, ["key"]).select("fact")
    )
    large_df = small_df.withColumn("fact", F.repeat("fact", 1000))
    assert "slice" in get_executed_plan(
        joins.join_skew_aware(skewed, large_df, ["key"]).select("key")
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        latest_per_key(skewed, ["key"], ["value"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_prepare_population_scans_raw_waves_three_times(spark, small_panel):
    raw_count = sum(
        row.n for row in ingest.records_per_wave(spark, small_panel).collect()
    )
    with rows_moved(spark) as metrics:
        ingest.prepare_population(spark, small_panel)
    assert metrics["read"] // raw_count == 3


def test_collect_bounded_rejects_oversized_lookup_table(spark):
    with pytest.raises(InputError, match="should be small"):
        collect_bounded(spark.range(MAX_LOCAL_ROWS + 1), "the table")


def test_scans_prune_columns_and_push_down_salary_filter(spark, small_panel, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(exploration.salary_percentiles_approx(spark, small_panel))
    assert "GreaterThan(p05d01,0.0)" in plan
    assert not re.search("observaciones|num_hogar|factor|p03a03a", plan)


def test_period_filter_prunes_prepared_table_partitions(spark, small_panel, tmp_path):
    ingest.prepare_population(spark, small_panel, str(tmp_path))
    quarter_df = load_population(spark, str(tmp_path), 2025).filter(
        "periodo_archivo = '2025T2'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*2025T2", get_executed_plan(quarter_df))


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_waves,
        quality.complete_cases,
        exploration.decode_labels,
        features.standardise_features,
        features.encode_features,
        segmentation.assign_segments,
        diagnostics.score_residuals,
    ],
    ids=by_name,
)
def test_record_level_jobs_avoid_shuffles_and_python_udfs(spark, small_panel, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(job(spark, small_panel))
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.missingness_report,
        quality.exclusion_waterfall,
        quality.numeric_coercion_audit,
    ],
    ids=by_name,
)
def test_count_reports_scan_each_wave_once_and_shuffle_only_aggregates(
    spark, small_panel, job
):
    plan = get_executed_plan(job(spark, small_panel))
    assert plan.count("FileScan") == 5
    assert set(re.findall(r"Exchange (\w+)", plan)) == {"SinglePartition"}


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = spark.range(5)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint_to_storage(df)
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert_same_rows(collect_rows(checkpointed_df), collect_rows(df))
    assert all(checkpoint_dir in path for path in storage.staged(df).inputFiles())
    assert checkpoint_dir in storage.resolve_output_folder(spark, None, "job")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
