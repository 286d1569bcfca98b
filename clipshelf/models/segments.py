"""Segment shops by price level, commission rate and rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, log1p, stddev_pop

from clipshelf.functions.numbers import is_finite
from clipshelf.operators.lineage import written
from clipshelf.sources.workspace import Workspace

_FEATURE_COLUMNS = ("log_price", "seller_rate", "rating")

# A smaller standard deviation is just floating-point noise from averaging a constant.
_MIN_STDDEV = 1e-9


def build_shop_profiles(products: DataFrame) -> DataFrame:
    """Average each shop's product features across all catalogs, excluding rows with invalid values."""
    is_valid = expr("shop_id is not null and seller_rate is not null and price >= 0")
    return (
        products.filter(is_valid & is_finite("price") & is_finite("rating"))
        .withColumn("log_price", log1p("price"))
        .groupBy("shop_id")
        .agg(*(avg(feature).alias(feature) for feature in _FEATURE_COLUMNS))
    )


def assign_segments(profiles: DataFrame, count: int = 4, seed: int = 0) -> DataFrame:
    """Add a ``segment`` column using k-means, scaling features to unit variance so that they are weighted equally."""
    stddevs = (
        profiles.agg(
            *(stddev_pop(feature).alias(feature) for feature in _FEATURE_COLUMNS)
        )
        .first()
        .asDict()
    )
    scaled_cols = [
        col(feature) / stddev
        for feature, stddev in stddevs.items()
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_cols:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=count, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def shop_segments(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    count: int = 4,
    seed: int = 0
) -> DataFrame:
    """Cluster shops into ``count`` segments and save each one's size and feature means to ``segment_centers``."""
    workspace = Workspace(spark, inputs, store)
    profiles = written(build_shop_profiles(workspace.read("products")))
    shops = workspace.save(
        "shop_segments", assign_segments(profiles, count, seed)
    ).read()
    centers = shops.groupBy("segment").agg(
        F.count("*").alias("shops"),
        *(avg(feature).alias(feature) for feature in _FEATURE_COLUMNS)
    )
    workspace.save("segment_centers", centers)
    return shops
