"""Changes in items between consecutive observations, across all accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct

from clipshelf.functions.dates import utc_day
from clipshelf.operators.ordered import build_versions
from clipshelf.operators.picks import last_per_key
from clipshelf.plans.offers import OBSERVATION_ORDER, unnest_offers


def build_price_versions(parsed_offers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per item and period of unchanged price and rates."""
    tracked_columns = ["raw_price", "seller_rate", "default_rate"]
    observations = (
        parsed_offers.filter("item_id is not null")
        .select("item_id", *OBSERVATION_ORDER, *tracked_columns)
        .distinct()
    )
    return build_versions(
        observations, "item_id", *OBSERVATION_ORDER, tracked_columns
    ).selectExpr(
        "item_id",
        "int(version) as version",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "rows as sightings"
    )


def compute_daily_sales(offers: DataFrame) -> DataFrame:
    """Compute the change in each item's cumulative sales between the UTC days on which it was observed.

    Observations are first deduplicated to the latest per day, so even a hot item's window partition is bounded
    by the number of days.
    """
    counters = unnest_offers(offers).filter(
        "item_id is not null and historical_sold >= 0"
    )
    counters = counters.select(
        "item_id",
        utc_day("fetched_at").alias("day"),
        col("historical_sold").alias("sold"),
        *OBSERVATION_ORDER
    )
    previous = lag(struct("day", "sold")).over(
        Window.partitionBy("item_id").orderBy("day")
    )
    return (
        last_per_key(counters, ["item_id", "day"], OBSERVATION_ORDER)
        .withColumn("previous", previous)
        .filter("previous is not null")
        .selectExpr(
            "item_id",
            "day",
            "previous.day as previous_day",
            "sold",
            "sold - previous.sold as units",
            "(sold - previous.sold) / datediff(day, previous.day) as units_per_day",
        )
    )
