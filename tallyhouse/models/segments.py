"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.models.fitting import assemble_features
from tallyhouse.operators.staging import stage_with_metrics
from tallyhouse.reports.customers import buyer_measures

_MEASURES = ("recency_days", "order_count", "revenue")


def segment_buyers(
    lines: DataFrame,
    as_of: date = rules.SNAPSHOT_DATE,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster buyers by k-means on standardized log RFM metrics; segment 1 has the lowest mean revenue."""
    buyers, feature_stats = stage_with_metrics(
        buyer_measures(lines, as_of),
        **{
            name: F.expr(f"array(avg(log1p({name})), stddev_pop(log1p({name})))")
            for name in _MEASURES
        },
    )
    z_scores = [
        (
            f"(log1p({name}) - {mean!r}D) / {stddev!r}D AS z_{name}"
            if stddev
            else f"0D AS z_{name}"
        )
        for name, (mean, stddev) in feature_stats.items()
    ]
    feature_cols = [f"z_{name}" for name in _MEASURES]
    features = assemble_features(buyers.selectExpr("*", *z_scores), feature_cols)
    num_clusters = features.select(feature_cols).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return buyers.withColumn("segment", F.lit(1))

    # With few distinct points, initialization can leave a cluster empty, so retry with more steps.
    for init_steps in (2, 8, 32):
        kmeans = KMeans(
            k=num_clusters, initSteps=init_steps, seed=seed, maxIter=100, tol=0.01
        )
        clustered = kmeans.fit(features).transform(features)
        mean_revenue = clustered.groupBy("prediction").agg(
            F.avg("revenue").alias("revenue")
        )
        sorted_clusters = [
            row.prediction
            for row in mean_revenue.orderBy("revenue", "prediction").take(num_segments)
        ]
        if len(sorted_clusters) == num_clusters:
            break
    segment = F.array_position(F.lit(sorted_clusters), F.col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))
