"""Jobs that cluster workers into segments, or apply and evaluate stored segmentations.

Feature scaling is always fitted on the training year, so distances are comparable across waves.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagepanel.codebook import (
    NUMERIC_PREDICTORS,
    PERIOD,
    PERSON_KEY,
    SALARY,
    TRAINING_YEAR,
)
from wagepanel.errors import NoTrainingRowsError
from wagepanel.functions.expressions import percent
from wagepanel.operators import segments
from wagepanel.operators.features import Scale, fit_scales
from wagepanel.operators.frames import create_local_df
from wagepanel.operators.kmeans import fit_kmeans
from wagepanel.operators.quantiles import Ranking
from wagepanel.operators.segments import WeightedPoints, Segmentation, SegmentModel
from wagepanel.plans.training import models_path
from wagepanel.session import run_concurrently
from wagepanel.sources.lookups import read_segmentations
from wagepanel.sources.prepared import load_population
from wagepanel.storage import (
    join_path,
    resolve_output_folder,
    table_path,
    write_report,
    write_table,
)

__all__ = [
    "segment_workers",
    "k_sweep",
    "kmeans_segments",
    "apply_learned_segments",
    "assign_segments",
    "segment_profile",
    "silhouette_score",
    "refine_centres",
]

FEATURE_SETS = {
    "sin_salario": NUMERIC_PREDICTORS,
    "con_salario": (*NUMERIC_PREDICTORS, SALARY),
}
CLUSTER_COUNTS = (2, 3, 4, 5)

# Cluster on working conditions only; salary is an outcome to compare across segments afterwards.
CHOSEN_SET, CHOSEN_COUNT = "sin_salario", 3
STANDARD_SCHEME = "k3"


class _Candidate(NamedTuple):
    model: SegmentModel
    silhouette: float | None


def segment_workers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all candidate clusterings and summarise the selected model's three segments.

    Writes the comparison to the ``k_sweep`` report and the selected centres to ``segment_centres``.
    The selected model is also saved under ``models`` so it can be applied to later waves.
    """
    candidates = _fit_candidates(spark, data_dir)
    selected_model, silhouette = candidates[CHOSEN_SET, CHOSEN_COUNT]
    segmentation = selected_model.segmentation
    centre_rows = [
        (STANDARD_SCHEME, segment, *centre)
        for segment, centre in segmentation.centres.items()
    ]
    centres_schema = f"esquema string, segmento int, {_double_columns_ddl()}"
    output_dir = resolve_output_folder(spark, output_dir, "segments")
    write_report(_compare_candidates(spark, candidates), output_dir, "k_sweep")
    write_report(
        create_local_df(spark, centre_rows, centres_schema),
        output_dir,
        "segment_centres",
    )
    selected_model.save(spark, segments_path(models_path(spark, output_dir)))
    return create_local_df(
        spark,
        [
            (segment, stats.n, *stats.mean, silhouette)
            for segment, stats in sorted(segmentation.members.items())
        ],
        f"cluster int, n bigint, {_double_columns_ddl('avg_')}, silhouette double",
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silhouette, cost and standardised centres for k = 2 to 5, with and without salary."""
    return _compare_candidates(spark, _fit_candidates(spark, data_dir))


def kmeans_segments(
    spark: SparkSession, data_dir: str, k: int = CHOSEN_COUNT
) -> DataFrame:
    """Fit k-means on age, tenure and hours, and assign each training-year record to a cluster."""
    training_df = load_population(spark, data_dir, TRAINING_YEAR).select(
        *PERSON_KEY, *NUMERIC_PREDICTORS
    )
    return _with_cluster(training_df, _fit_segment_model(spark, data_dir, k))


def apply_learned_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Apply the three fitted segments to all waves and report their size and salary by quarter.

    Loads the model from ``models_dir`` if given; otherwise fits and saves one first.
    The labelled records are written to the ``segmented_workers`` table.
    """
    output_dir = resolve_output_folder(spark, output_dir, "segments")
    model_path = segments_path(models_dir or models_path(spark, output_dir))
    if models_dir is None:
        _require_centres(_fit_segment_model(spark, data_dir, CHOSEN_COUNT)).save(
            spark, model_path
        )
    model = _require_centres(SegmentModel.load(spark, model_path))
    population_df = load_population(spark, data_dir).select(
        *PERSON_KEY, *NUMERIC_PREDICTORS, SALARY
    )
    output_path = table_path(output_dir, "segmented_workers")
    labelled_df = write_table(
        _with_cluster(population_df, model), output_path, partition_by=[PERIOD]
    )
    profiles_df = _profile_segments(labelled_df, PERIOD, "cluster")
    centres = model.segmentation.centres
    centre_map = F.map_from_arrays(
        F.lit(list(centres)), F.lit([list(centre) for centre in centres.values()])
    )
    metric_columns = profiles_df.columns[2:]
    return profiles_df.select(
        PERIOD, "cluster", centre_map[F.col("cluster")].alias("centro"), *metric_columns
    )


def assign_segments(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the wage earners of all waves with their nearest stored segment and its distance.

    Centres are loaded from ``models_dir`` if given, otherwise from ``data_dir``.
    """
    population_df = load_population(spark, data_dir).select(
        *PERSON_KEY, *NUMERIC_PREDICTORS
    )
    assigned_df = with_standard_segment(population_df, data_dir, models_dir)
    return assigned_df.select(
        *population_df.columns,
        "segmento",
        F.sqrt("squared_distance").alias("distancia"),
    )


def segment_profile(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Report size, feature means and salary per stored scheme and segment in the training year."""
    training_df = load_population(spark, data_dir, TRAINING_YEAR)
    assigned_df = segments.assign(
        training_df, *_load_segmentation_schemes(spark, data_dir, models_dir)
    )
    return _profile_segments(
        assigned_df.filter(F.col("esquema").isNotNull()), "esquema", "segmento"
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored scheme's silhouette score on the training year, without sampling."""
    with _training_points(spark, data_dir, NUMERIC_PREDICTORS) as points:
        stats_by_scheme = segments.compute_cluster_stats(
            points, read_segmentations(spark, data_dir)
        )
        scores = segments.compute_silhouette_scores(points, stats_by_scheme)
    return create_local_df(
        spark,
        [
            (scheme, stats.n, len(stats.members), scores[scheme])
            for scheme, stats in stats_by_scheme.items()
        ],
        "esquema string, n bigint, n_segmentos int, silhouette double",
    )


def refine_centres(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Refit each stored scheme, warm-starting from its centres to keep segment IDs stable."""
    with _training_points(spark, data_dir, NUMERIC_PREDICTORS) as points:
        refined_schemes = segments.run_lloyd(
            points, read_segmentations(spark, data_dir), iterations
        )
    centre_rows = [
        (
            scheme,
            segment,
            segmentation.members[segment].n if segment in segmentation.members else 0,
            *centre,
        )
        for scheme, segmentation in refined_schemes.items()
        for segment, centre in segmentation.recentred().centres.items()
    ]
    return create_local_df(
        spark,
        centre_rows,
        f"esquema string, segmento int, n bigint, {_double_columns_ddl()}",
    )


def with_standard_segment(
    rows: DataFrame, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Assign ``rows`` to the three standard segments stored in ``data_dir`` or ``models_dir``."""
    schemes, scales = _load_segmentation_schemes(
        rows.sparkSession, data_dir, models_dir
    )
    segmentation = schemes.get(STANDARD_SCHEME, Segmentation(NUMERIC_PREDICTORS, {}))
    return segments.assign(rows, {STANDARD_SCHEME: segmentation}, scales)


def segments_path(models_dir: str) -> str:
    """Return the path of the selected segmentation model under ``models_dir``."""
    return join_path(models_dir, "segments")


def _load_segmentation_schemes(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> tuple[dict[str, Segmentation], Mapping[str, Scale]]:
    if models_dir is None:
        scales = fit_scales(
            load_population(spark, data_dir, TRAINING_YEAR), NUMERIC_PREDICTORS
        )
        return read_segmentations(spark, data_dir), scales
    model = SegmentModel.load(spark, segments_path(models_dir))
    return {STANDARD_SCHEME: model.segmentation}, model.scales


def _training_points(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> AbstractContextManager[WeightedPoints]:
    return segments.distinct_points(
        load_population(spark, data_dir, TRAINING_YEAR), features
    )


def _fit_segment_model(spark: SparkSession, data_dir: str, k: int) -> SegmentModel:
    with _training_points(spark, data_dir, FEATURE_SETS[CHOSEN_SET]) as points:
        return SegmentModel(fit_kmeans(points, [k])[k], points.scales)


def _require_centres(model: SegmentModel) -> SegmentModel:
    if not model.segmentation.centres:
        raise NoTrainingRowsError("there were no rows to learn worker profiles from")
    return model


def _with_cluster(rows: DataFrame, model: SegmentModel) -> DataFrame:
    assigned_df = segments.assign(rows, {"learnt": model.segmentation}, model.scales)
    return assigned_df.select(*rows.columns, F.col("segmento").alias("cluster"))


def _profile_segments(
    members: DataFrame, group_col: str, segment_col: str
) -> DataFrame:
    """Compute each segment's size, share within ``group_col``, means and exact median salary."""
    group_keys = [group_col, segment_col]
    n = F.col("n")
    feature_sums = (F.sum(name).alias(name) for name in NUMERIC_PREDICTORS)
    totals = {f"avg_{name}": F.col(name) for name in NUMERIC_PREDICTORS}
    totals[f"avg_{SALARY}"] = n * F.col(SALARY)
    ranking = Ranking.of(members, group_keys, SALARY, *feature_sums)
    return ranking.quantiles({"mediana_salario": 50}, totals).select(
        *group_keys,
        n,
        percent(n, F.sum(n).over(Window.partitionBy(group_col))).alias("pct"),
        *((F.col(name) / n).alias(name) for name in totals),
        "mediana_salario",
    )


def _fit_candidates(
    spark: SparkSession, data_dir: str
) -> dict[tuple[str, int], _Candidate]:
    """Fit and score a model for each feature set and cluster count.

    Points are deduplicated per feature set, as excluding salary leaves far fewer distinct points.
    """

    def fit_feature_set(feature_set: str) -> dict[int, _Candidate]:
        with _training_points(spark, data_dir, FEATURE_SETS[feature_set]) as points:
            segmentations = fit_kmeans(points, CLUSTER_COUNTS)
            scores = segments.compute_silhouette_scores(points, segmentations)
        return {
            k: _Candidate(SegmentModel(segmentations[k], points.scales), scores[k])
            for k in segmentations
        }

    results = run_concurrently(spark, fit_feature_set, FEATURE_SETS)
    return {
        (feature_set, k): candidate
        for feature_set, by_k in results.items()
        for k, candidate in by_k.items()
    }


def _compare_candidates(
    spark: SparkSession, candidates: Mapping[tuple[str, int], _Candidate]
) -> DataFrame:
    rows = []
    for (feature_set, k), (model, silhouette) in candidates.items():
        segmentation = model.segmentation
        rows.append(
            (
                feature_set,
                k,
                segmentation.n,
                silhouette,
                segmentation.cost,
                segmentation.standardised(model.scales),
            )
        )
    metrics_ddl = (
        "n bigint, silhouette double, costo double, centros array<array<double>>"
    )
    return create_local_df(spark, rows, f"conjunto string, k int, {metrics_ddl}")


def _double_columns_ddl(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{name} double" for name in NUMERIC_PREDICTORS)
