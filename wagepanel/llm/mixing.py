"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

To sample a source for 2.4 epochs, every document is included twice, and those whose hash is below
a threshold a third time. The threshold comes from a histogram of word counts by hash bucket, in
which only the bucket where the budget runs out is refined further. Samples are nested: a larger
target selects a superset of what a smaller one selects.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wagepanel.llm.columns import count_matches, sanitize_text
from wagepanel.operators.frames import collect_bounded, create_local_df
from wagepanel.operators.joins import join_null_safe
from wagepanel.storage import staged

Source = str | None
Weights = Mapping[Source, float]

_HASH_BITS = 60
_BITS_PER_LEVEL = 12

_ADDED_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources in order, cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights, and unlisted sources are excluded. It may also be a
    function that receives the sources in code point order with null last. The total word budget is
    ``budget`` times the corpus word count, and each source is capped at ``max_epochs`` epochs.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


class _Threshold(NamedTuple):
    """A sampling cutoff. Of the ``n_tied`` rows with exactly this hash, ``n_taken`` are selected."""

    hash: int
    n_tied: int = 0
    n_taken: int = 0


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add sampling plan columns to every row of ``docs``, replacing any with the same names.

    ``size`` is the row's word count, ``source_size`` and ``target`` are its source's total and
    target word counts, ``copies`` is how often the row is sampled, and ``taken`` is
    ``size * copies``. Each source's sampled word count is within half a document of its target.
    The result does not depend on the partitioning.

    A null text has size 0, a null source is treated as a separate source, and a null key is a
    valid key. Duplicate rows are counted separately and may differ by one in ``copies``. At most
    100,000 sources are supported, because their totals are broadcast.
    """
    planned = _assign_copy_counts(docs, mixture, key_col, text_col, source_col)
    input_cols = [
        F.col("row")[c].alias(c)
        for c in docs.columns
        if c.lower() not in _ADDED_COLUMNS
    ]
    sampled_words = F.col("size") * F.col("copies")
    return planned.withColumn("taken", sampled_words).select(
        *input_cols, *_ADDED_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as often as ``plan_mixture`` specifies."""
    explode_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        _assign_copy_counts(docs, mixture, key_col, text_col, source_col)
        .select("row", explode_copies)
        .select("row.*")
    )


def allocate_budget(
    sizes: Mapping[Source, int], mixture: Mixture
) -> dict[Source, Fraction]:
    """Return each source's target word count. Budget above a source's cap is reallocated by weight."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    raw_weights = (
        mixture.weights(sources) if callable(mixture.weights) else mixture.weights
    )
    if min(mixture.budget, mixture.max_epochs, *raw_weights.values()) < 0:
        raise ValueError("weights, budget and epochs cannot be negative")
    weights = {
        name: Fraction(raw_weights[name]) for name in sources if raw_weights.get(name)
    }
    budget = Fraction(mixture.budget) * sum(sizes.values())
    total_weight = sum(weights.values())
    targets = dict.fromkeys(sources, Fraction(0))
    # Sources with the fewest words per unit of weight reach their cap first.
    for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
        cap = Fraction(mixture.max_epochs * sizes[name])
        targets[name] = min(budget * weights[name] / total_weight, cap)
        budget = budget - targets[name]
        total_weight = total_weight - weights[name]
    return targets


def _assign_copy_counts(
    docs: DataFrame, mixture: Mixture, key_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Return each document as a ``row`` struct with its size, source size, target and copy count."""
    text = sanitize_text(text_col)
    sampling_hash = F.xxhash64(F.lit(mixture.seed), key_col, text)
    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).cast("string").alias("source"),
        count_matches(text).alias("size"),
        F.shiftrightunsigned(sampling_hash, 64 - _HASH_BITS).alias("hash"),
    )
    doc_stats = staged(hashed_docs.drop("row"))
    sizes = dict(
        collect_bounded(doc_stats.groupBy("source").sum("size"), "the list of sources")
    )
    targets = allocate_budget(sizes, mixture)
    epochs = {
        name: divmod(target, sizes[name] or 1) for name, target in targets.items()
    }
    thresholds = _find_thresholds(
        doc_stats, {name: remainder for name, (_, remainder) in epochs.items()}
    )
    source_plans = create_local_df(
        docs.sparkSession,
        [
            (s, size, float(targets[s]), epochs[s][0], *thresholds[s])
            for s, size in sizes.items()
        ],
        "source string, source_size long, target double, epochs long,"
        " threshold long, n_tied long, n_taken long",
    )
    planned = join_null_safe(hashed_docs, F.broadcast(source_plans), ["source"])

    def with_copies(df: DataFrame, has_extra_copy: Column) -> DataFrame:
        copies = (F.col("epochs") + has_extra_copy.cast("long")).alias("copies")
        return df.select("row", "size", "source_size", "target", copies)

    at_threshold = (F.col("hash") == F.col("threshold")) & (F.col("n_taken") > 0)
    is_selected = (F.col("hash") < F.col("threshold")) | at_threshold
    if not any(
        0 < threshold.n_taken < threshold.n_tied for threshold in thresholds.values()
    ):
        return with_copies(planned, is_selected)
    tied_rows = _number_duplicates(planned.filter(at_threshold))
    return with_copies(planned.filter(~at_threshold), is_selected).unionByName(
        with_copies(tied_rows, F.col("number") <= F.col("n_taken"))
    )


def _find_thresholds(
    doc_stats: DataFrame, budgets: Mapping[Source, Fraction]
) -> dict[Source, _Threshold]:
    """Find the hash threshold for each source that selects the word count closest to its budget."""
    thresholds = dict.fromkeys(budgets, _Threshold(0))
    pending = {name: (0, budget) for name, budget in budgets.items() if budget}
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        if not pending:
            break
        for bucket in _boundary_buckets(doc_stats, pending, shift):
            remaining = pending.pop(bucket.source)[1] - bucket.before
            if bucket.lowest == bucket.highest:
                n_taken = round(remaining * bucket.n / bucket.words)
                thresholds[bucket.source] = _Threshold(bucket.lowest, bucket.n, n_taken)
            else:
                pending[bucket.source] = (bucket.bucket, remaining)
    return thresholds


def _boundary_buckets(
    doc_stats: DataFrame, pending: Mapping[Source, tuple[int, Fraction]], shift: int
) -> list[Row]:
    """Split each source's parent bucket and return the sub-bucket where its budget runs out."""
    parents = create_local_df(
        doc_stats.sparkSession,
        [(name, parent, int(budget)) for name, (parent, budget) in pending.items()],
        "source string, parent long, budget long",
    )
    histogram = (
        join_null_safe(doc_stats, F.broadcast(parents), ["source"])
        .filter(F.shiftright("hash", shift + _BITS_PER_LEVEL) == F.col("parent"))
        .groupBy("source", "budget", F.shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.count("*").alias("n"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
    )
    words_before = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("words")
    remaining = F.col("budget") - F.col("before")
    boundaries = histogram.withColumn("before", words_before).filter(
        (remaining >= 0) & (remaining < F.col("words"))
    )
    return collect_bounded(boundaries, "the list of boundary buckets")


def _number_duplicates(tied_rows: DataFrame) -> DataFrame:
    """Add a 1-based ``number`` to each source's duplicates without moving them to one partition."""
    partitioned = staged(tied_rows.withColumn("part", F.spark_partition_id()))
    rows_before = F.sum("count").over(
        Window.partitionBy("source").orderBy("part")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("source", "part").count().withColumn("earlier", rows_before)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("source", "part").orderBy("hash")
    )
    with_offsets = join_null_safe(partitioned, offsets, ["source", "part"])
    return with_offsets.withColumn("number", F.col("earlier") + local_row_number)
