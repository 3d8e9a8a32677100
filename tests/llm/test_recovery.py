"""Test that results are unchanged when shuffle outputs are lost mid-job, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.checks import assert_same_rows, collect_rows
from wagepanel.llm import queries

SHUFFLING_JOBS = [
    queries.embedding_near_dedup,
    queries.hmm_scores,
    queries.html_main_text,
    queries.token_store,
    queries.minhash_near_dedup,
    queries.source_mix,
    queries.license_scan,
    corpus_pipeline.run,
]


@contextmanager
def losing_shuffle_outputs(spark):
    """Unregister each new shuffle's outputs once, as soon as any are available.

    Yields the set of affected shuffle IDs.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = threading.Event()

    def unregister_outputs():
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=unregister_outputs)
    fault_injector.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_results_are_unaffected_by_shuffle_loss_and_partitioning(
    spark, sample_corpus, configure, job
):
    expected = collect_rows(job(spark, sample_corpus).drop("token_ids"))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    with losing_shuffle_outputs(spark) as lost_ids:
        actual = collect_rows(job(spark, sample_corpus).drop("token_ids"))
    assert lost_ids
    assert_same_rows(actual, expected)
