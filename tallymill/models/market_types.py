"""Cluster markets by their deviations from the benchmarks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import (
    array_of,
    look_up,
    named_columns,
    string_array,
)
from tallymill.sources.catalogue import Rule
from tallymill.workspace import materialize, run_concurrently

N_CLUSTERS = 4
MIN_OBSERVED = 15

# A single initialisation often converges to a local optimum that merges two clusters and splits a third.
_N_STARTS = 4
# A run has converged when no centroid moves further than this, in percentage points.
_CONVERGENCE_TOLERANCE_PP = 0.01


def build_market_profiles(observations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build a `profile` for each source and country with at least `MIN_OBSERVED` observed indicators.

    The profile holds the mean deviation from the benchmark for each rule, or 0 where there is no data.
    """
    rule_no = look_up(
        "indicator_code",
        {rule.indicator_code: index for index, rule in enumerate(rules)},
    )
    means = (
        f"avg(hundredths) FILTER (WHERE rule_no = {index}) / 100"
        for index in range(len(rules))
    )
    return (
        observations.filter(
            "value_pct BETWEEN 0 AND 100 AND global_avg_pct BETWEEN 0 AND 100"
        )
        .select(
            "*",
            *named_columns(
                rule_no=rule_no,
                hundredths="CAST((value_pct - global_avg_pct) * 100 AS int)",
            ),
        )
        .groupBy("source_id", "country_code")
        .agg(*named_columns(means=array_of("double", means)))
        .select(
            "source_id",
            "country_code",
            *named_columns(
                n_observed="size(array_compact(means))",
                profile="transform(means, mean -> coalesce(mean, 0D))",
            ),
        )
        .filter(f"n_observed >= {MIN_OBSERVED}")
    )


def assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add a one-based `cluster_no` from the lowest-cost of several k-means runs on the unscaled profiles."""
    profiles = materialize(profiles, "market-profiles")
    if profiles.isEmpty():
        return profiles.select("*", *named_columns(cluster_no="1"))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = (
        KMeans(k=N_CLUSTERS, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE_PP)
        for seed in range(_N_STARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(
        *profiles.columns, *named_columns(cluster_no="prediction + 1")
    )


def compute_centroids(
    clustered_profiles: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the mean deviation per cluster and indicator, with the indicator's `position` in the profile."""
    codes = string_array(rule.indicator_code for rule in rules)
    return (
        clustered_profiles.selectExpr(
            "cluster_no", "posexplode(profile) AS (position, deviation)"
        )
        .groupBy("cluster_no", "position")
        .agg(
            *named_columns(
                indicator_code=f"{codes}[position]",
                n_profiles="count(*)",
                mean_deviation_pp="avg(deviation)",
            )
        )
    )


def compute_centroid_distances(
    clustered_profiles: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the Euclidean distance from each profile to its cluster centroid."""
    centroid_expr = "sort_array(collect_list(struct(position, mean_deviation_pp))).mean_deviation_pp"
    centroid_vectors = centroids.groupBy("cluster_no").agg(
        *named_columns(centre=centroid_expr)
    )
    distance = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term))"
    return clustered_profiles.join(
        F.broadcast(centroid_vectors), "cluster_no", "left"
    ).select(
        "source_id",
        "country_code",
        "n_observed",
        "cluster_no",
        *named_columns(distance=distance),
    )
