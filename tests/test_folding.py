"""Test that key-first deduplication matches full-row grouping with a much smaller shuffle."""

import math

import pytest

from tests import panels
from tests.checks import (
    assert_same_rows,
    rows_moved,
    collect_rows,
    total_shuffle_bytes,
    stages_run,
)
from wagepanel.codebook import ANSWERS, PERSON_KEY
from wagepanel.operators import joins
from wagepanel.operators.frames import deduplicate_with_counts
from wagepanel.plans.ingest import harmonised_records, load_deliveries
from wagepanel.plans.quality import distinct_records


def grouped_records(spark, data_dir):
    return deduplicate_with_counts(
        harmonised_records(spark, data_dir), [*PERSON_KEY, *ANSWERS, "antiguedad"]
    )


def test_answer_columns_are_not_shuffled_for_unique_keys(spark, medium_panel):
    with stages_run(spark) as full_row_stages:
        expected = collect_rows(grouped_records(spark, medium_panel))
    with stages_run(spark) as key_first_stages:
        actual = collect_rows(distinct_records(spark, medium_panel))
    assert_same_rows(actual, expected)
    assert (
        total_shuffle_bytes(key_first_stages) < total_shuffle_bytes(full_row_stages) / 2
    )


@pytest.mark.parametrize("bits", [1, 2**26], ids=["full bitmap", "sparse bitmap"])
def test_dedup_matches_full_row_grouping_on_edge_cases(
    spark, tmp_path, monkeypatch, bits
):
    monkeypatch.setattr(joins, "_BITMAP_BITS", bits)
    # Synthetic records: duplicates, a key conflict, null keys, empty records, signed zeros, and a
    # household with edge-case person numbers, one of them duplicated.
    records = [
        *[panels.make_person_record()] * 3,
        panels.make_person_record(p05d01=math.inf),
        *[panels.make_person_record(num_hogar=None)] * 2,
        panels.make_person_record(num_persona=None),
        *[panels.make_person_record(**dict.fromkeys(panels.HEADER))] * 2,
        panels.make_person_record(
            num_hogar=2, p05d01=-0.0, p05c07a=-0.0, p05c07b=-0.0, factor=math.nan
        ),
        panels.make_person_record(num_hogar=3, p05d01=-0.0),
        panels.make_person_record(num_hogar=3, p05d01=0.0),
        *[panels.make_person_record(num_hogar=4, num_persona=None)] * 2,
        *(
            panels.make_person_record(num_hogar=5, num_persona=n)
            for n in (-(2**63), -1, -1, 1, 65, 2**63 - 1)
        ),
    ]
    waves = {
        "2025T1": records,
        "2025T3": records,
        "2026T1": [panels.make_person_record()],
    }
    data_dir = panels.write_panel(tmp_path, waves)
    actual_df = distinct_records(spark, data_dir)
    expected_df = grouped_records(spark, data_dir)
    assert actual_df.schema == expected_df.schema
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    data_dir = panels.write_panel(
        tmp_path, {"2025T1": [panels.make_person_record()] * 10_000}
    )
    with rows_moved(spark) as row_counts:
        assert [
            row.n_copias for row in distinct_records(spark, data_dir).collect()
        ] == [10_000]
    assert row_counts["shuffled"] < 10
