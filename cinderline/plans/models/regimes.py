"""Weather regime clustering with k-means.

Lloyd's algorithm is initialised from equal-sized humidity buckets. This needs no random seed, and since no iteration
increases the sum of squared distances, the result is never worse than the initial buckets. MLlib's k-means does not
support this initialisation.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import has_fire_label
from cinderline.operators.cleaning import deduplicate
from cinderline.operators.ordering import assign_sequential_ids
from cinderline.plans.models.logistic import has_valid_features
from cinderline.schemas import FIRE_FLAG_COLUMN, WEATHER_CONDITION_COLUMNS
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.workspace import Workspace

HUMIDITY = "umidade_relativa"


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


class Regimes(NamedTuple):
    """Clustering result: each observation's regime assignment and each regime's centroid in the original units."""

    members: DataFrame
    centres: DataFrame


def _nearest_cluster(
    clusters: Sequence[Row], feature_stats: Mapping[str, Row]
) -> Column:
    """Return an expression for the nearest centroid's ID on standardised features. Ties go to the first cluster.

    The row's squared norm is constant across clusters and is omitted, which makes each score linear.
    """
    scores = []
    for cluster in clusters:
        terms = ["0D"]
        for name, (mean, stddev) in feature_stats.items():
            centroid = (cluster[name] - mean) / stddev
            terms.append(
                f"{centroid**2!r}D - ({name} - {mean!r}D) * {2 * centroid / stddev!r}D"
            )
        scores.append(" + ".join(terms))
    scores_sql = f"array({', '.join(scores)})"
    ids_sql = ", ".join(str(cluster.id) for cluster in clusters)
    return F.expr(
        f"element_at(array({ids_sql}), int(array_position({scores_sql}, array_min({scores_sql}))))"
    )


def _summarise_clusters(
    df: DataFrame, assignment: Column, prev_assignment: Column
) -> list[Row]:
    """Collect each cluster's `id`, `size`, means and count of rows reassigned (`moved`) since `prev_assignment`."""
    grouped = df.withColumns({"id": assignment, "earlier": prev_assignment}).groupBy(
        "id"
    )
    means = [
        F.avg(name).alias(name)
        for name in (FIRE_FLAG_COLUMN, *WEATHER_CONDITION_COLUMNS)
    ]
    counts = [F.expr("count_if(id <> earlier) AS moved"), F.expr("count(*) AS size")]
    return sorted(grouped.agg(*counts, *means).collect())


def _fit_kmeans(
    df: DataFrame, num_clusters: int, tolerance: float, most_iterations: int
) -> tuple[Column, list[Row]]:
    """Run k-means and return the cluster assignment expression and the cluster summaries.

    `df` must have a zero-based `rank` column ordered by humidity.
    """
    moment_exprs = (
        f"if(min({name}) < max({name}), (avg({name}), stddev_pop({name})), NULL)"
        for name in WEATHER_CONDITION_COLUMNS
    )
    row_count, *moments = df.selectExpr("count(*)", *moment_exprs).first()
    feature_stats = {
        name: stats
        for name, stats in zip(WEATHER_CONDITION_COLUMNS, moments)
        if stats and stats[1]
    }

    bucket_size, remainder = divmod(row_count, num_clusters)
    assignment = F.expr(
        f"greatest(rank div {bucket_size + 1}, (rank - {remainder}) div {max(bucket_size, 1)})"
    )
    clusters = _summarise_clusters(df, assignment, assignment)
    if not row_count:
        return assignment, clusters
    for iteration in range(most_iterations):
        next_assignment = _nearest_cluster(clusters, feature_stats)
        next_clusters = _summarise_clusters(df, next_assignment, assignment)
        # Never return the initial buckets, since they may split rows with identical features.
        if (
            iteration
            and sum(cluster.moved for cluster in next_clusters) <= tolerance * row_count
        ):
            return assignment, clusters
        assignment = next_assignment
        clusters = next_clusters
    raise ConvergenceError(
        f"over {tolerance:.1%} of the rows still change regime after {most_iterations} iterations"
    )


def find_regimes(
    observations: DataFrame,
    num_clusters: int = 6,
    tolerance: float = 0.03,
    most_iterations: int = 1000,
) -> Regimes:
    """Cluster deduplicated, labelled observations until at most a `tolerance` fraction would be reassigned.

    Raises `ConvergenceError` if this takes more than `most_iterations`; unconverged clusters are never returned.
    """
    deduped_df = deduplicate(
        observations.filter(
            has_valid_features(WEATHER_CONDITION_COLUMNS) & has_fire_label()
        )
    )
    ranked_df = assign_sequential_ids(
        deduped_df.select("src_pos", FIRE_FLAG_COLUMN, *WEATHER_CONDITION_COLUMNS),
        "rank",
        [HUMIDITY, "src_pos"],
        0,
    )
    assignment, clusters = _fit_kmeans(
        ranked_df, num_clusters, tolerance, most_iterations
    )

    clusters_by_humidity = enumerate(
        sorted(clusters, key=lambda cluster: cluster[HUMIDITY]), start=1
    )
    centroid_schema = ", ".join(f"{name} double" for name in WEATHER_CONDITION_COLUMNS)
    regimes_df = create_local_df(
        ranked_df.sparkSession,
        [
            (cluster_id, regime, *stats)
            for regime, (cluster_id, _, *stats) in clusters_by_humidity
        ],
        f"id bigint, regime int, regime_rows bigint, regime_fire_rate double, {centroid_schema}",
    )
    members_df = ranked_df.select(
        "src_pos", F.col(FIRE_FLAG_COLUMN).cast("int"), assignment.alias("id")
    )
    members_df = members_df.join(F.broadcast(regimes_df), "id", "left").drop(
        "id", *WEATHER_CONDITION_COLUMNS
    )
    return Regimes(members_df, regimes_df.drop("id"))


def weather_regimes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster observations into six weather regimes, numbered by ascending humidity, and save the centroids."""
    regimes = find_regimes(read_table(spark, data_dir, "observations"))
    Workspace(spark, "train", target).save("weather_regimes", regimes.centres)
    return regimes.members
