"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tallyhouse.plans.books import open_tables
from tallyhouse.reports.customers import AS_OF, compute_rfm_metrics
from tallyhouse.storage.scratch import materialize

# Order counts and revenue are long-tailed, so they are log-transformed before computing distances.
FEATURES = (
    "ln(1 + order_count)",
    "ln(1 + greatest(revenue_usd, 0))",
    "double(recency_days)",
)


def assign_clusters(
    rfm_metrics: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a `cluster` based on standardized order count, revenue and recency.

    Centroids are fitted on all customers. Fewer clusters are used if there are too few distinct points.
    """
    columns = ["customer_id", "order_count", "revenue_usd", "recency_days"]
    customers = materialize(rfm_metrics.select(*columns), "purchases")
    feature_stats = customers.agg(
        *(F.expr(f"struct(avg({expr}), stddev_pop({expr}))") for expr in FEATURES)
    ).first()
    if customers.selectExpr(*FEATURES).distinct().limit(2).count() < 2:
        return customers.withColumn("cluster", lit(0))
    scaled = [
        (F.expr(expr) - mean) / (stddev or 1)
        for expr, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=4,
        maxIter=100,
        tol=1e-4,
        predictionCol="cluster",
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into five segments by their RFM metrics."""
    return assign_clusters(
        compute_rfm_metrics(open_tables(spark, source_dir).orders_in_dollars, AS_OF)
    )
