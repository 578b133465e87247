"""Account segmentation by k-means clustering on activity counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.sources.logs import lending_logs
from lendmill.sources.tables import read_source
from lendmill.workspace import materialize, make_scratch_path

NUM_SEGMENTS = 6

COUNT_FEATURES = {
    "supplies": "count_if(action = 'supply')",
    "redeems": "count_if(action = 'redeem')",
    "borrows": "count_if(action = 'borrow')",
    "repays": "count_if(action = 'repay')",
    "active_days": "count(distinct day)",
}

_POINTS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4
_SEEDS = range(1, 6)


def account_counts(logs: DataFrame) -> DataFrame:
    """Count each account's actions by type and its active days, across all chains."""
    counts = (
        F.expr(f"{aggregate} as {name}") for name, aggregate in COUNT_FEATURES.items()
    )
    return logs.filter("account is not null").groupBy("account").agg(*counts)


def fit_centroids(
    accounts: DataFrame, num_segments: int = NUM_SEGMENTS
) -> list[list[float]]:
    """Fit the segment centroids in ``ln(1 + count)`` space, sorted from least to most active.

    Most accounts share their counts with many others, so points are deduplicated and weighted by frequency. They are
    repartitioned and sorted by value, making the seeded initialization independent of the input partitioning. A fit
    with an empty cluster is retried with the next seed, and ``ArithmeticError`` is raised if every seed fails.
    """
    points = materialize(
        accounts.groupBy(*COUNT_FEATURES).agg(F.expr("double(count(*)) as weight"))
    )
    point_count = points.count()
    if point_count == 0:
        return [[0.0] * len(COUNT_FEATURES)]
    training_data = (
        points.repartition(
            _MIN_PARTITIONS + point_count // _POINTS_PER_PARTITION, *COUNT_FEATURES
        )
        .sortWithinPartitions(*COUNT_FEATURES)
        .select(
            array_to_vector(F.array(*map(F.log1p, COUNT_FEATURES))).alias("features"),
            "weight",
        )
    )
    for seed in _SEEDS:
        model = KMeans(k=num_segments, weightCol="weight", maxIter=100, seed=seed).fit(
            training_data
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == min(
            num_segments, point_count
        ):
            break
    else:
        raise ArithmeticError(
            f"Each of {len(_SEEDS)} starts left one of the {num_segments} segments empty"
        )
    return sorted(
        (
            [round(float(value), 9) for value in centroid]
            for centroid in model.clusterCenters()
        ),
        key=sum,
    )


def nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to an account's log-transformed counts."""
    distances = ", ".join(
        " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(COUNT_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def account_segments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Cluster all accounts into six behavioural segments and save the centroids as a table in ``target_dir``."""
    accounts = materialize(
        account_counts(lending_logs(read_source(spark, source_dir, "lending_events")))
    )
    centroids = fit_centroids(accounts)
    centroids_df = spark.createDataFrame(
        [(index, *centroid) for index, centroid in enumerate(centroids)],
        ["segment", *COUNT_FEATURES],
    )
    centroids_df.coalesce(1).write.parquet(
        target_dir or make_scratch_path(spark, "segment-centres")
    )
    return accounts.withColumn("segment", nearest_centroid(centroids))
