"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import CUSTOMER_PREFIX, SALE
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize

RFM_COLUMNS = ("recency_days", "invoice_count", "revenue")
_POINTS_PER_PARTITION = 100_000


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Return recency, invoice count and revenue per customer, with recency relative to the ledger's latest sale."""
    is_sale = (F.col("document_type") == SALE) & F.col("debit_account").startswith(
        CUSTOMER_PREFIX
    )
    sales = filter_dated(lines).filter(is_sale & (F.col("amount_pln") > 0))
    customers = sales.groupBy(F.col("debit_account").alias("customer_account")).agg(
        F.max("posting_date").alias("last_sale"),
        F.count_distinct("document_number").alias("invoice_count"),
        F.sum("amount_pln").alias("revenue"),
    )
    recency = F.datediff(sales.agg(F.max("posting_date")).scalar(), "last_sale")
    return customers.withColumn("recency_days", recency).select(
        "customer_account", *RFM_COLUMNS
    )


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return RFM metrics with a k-means ``segment``, numbered from 1 by ascending mean revenue.

    The metrics are skewed, so they are log-transformed and standardised before clustering. No segment is empty unless
    there are fewer distinct points than segments.
    """
    customers = materialize(compute_rfm_metrics(lines))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    features = customers.withColumn("point", F.array(*_standardize_features(customers)))
    points = materialize(features.groupBy("point").count())
    centroids = _replace_empty_clusters(
        points, _fit_centroids(points, num_segments, seed), num_segments
    )
    clustered = features.withColumn(
        "prediction", _nearest_centroid(centroids)["number"]
    )
    means = clustered.groupBy("prediction").agg(F.avg("revenue").alias("mean_revenue"))
    # The unpartitioned window is safe because there is only one row per segment.
    segment_ids = means.withColumn(
        "segment", F.row_number().over(Window.orderBy("mean_revenue", "prediction"))
    )
    return clustered.join(F.broadcast(segment_ids), "prediction").select(
        *customers.columns, "segment"
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by customer count, and return the centroids."""
    # Initial centroids are sampled per partition, so deterministic partitioning makes them reproducible on any cluster.
    training = points.repartition(
        points.count() // _POINTS_PER_PARTITION + 1, "point"
    ).sortWithinPartitions("point")
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=30,
        tol=0.005,
        solver="row",
    )
    model = kmeans.fit(training.withColumn("features", array_to_vector(F.col("point"))))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _replace_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Drop empty clusters and reseed them with the points farthest from their nearest centroid."""
    while True:
        assigned = points.select("point", _nearest_centroid(centroids).alias("nearest"))
        farthest = (
            assigned.groupBy("nearest.number")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[cluster_id] for cluster_id, _ in sorted(farthest)]
        distance, point = max(candidate for _, candidate in farthest)
        if len(centroids) == num_segments or not distance:
            return centroids
        centroids.append(point)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centroid and that centroid's index, ``number``."""
    distances = (
        sum((F.col("point")[axis] - value) ** 2 for axis, value in enumerate(coords))
        for coords in centroids
    )
    candidates = (
        F.struct(dist.alias("distance"), F.lit(i).alias("number"))
        for i, dist in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Log-transform the RFM metrics and scale them to zero mean and unit variance. Constant features become 0."""
    logs = [F.log1p(name) for name in RFM_COLUMNS]
    # Round away floating-point noise, which depends on the order in which partial sums are merged.
    moments = customers.agg(
        *(
            F.array(F.round(F.avg(log), 8), F.round(F.stddev_pop(log), 8))
            for log in logs
        )
    ).first()
    return [
        (log - mean) / stddev if stddev else F.lit(0.0)
        for log, (mean, stddev) in zip(logs, moments, strict=True)
    ]
