"""Predict item sales from listing features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from clipshelf.models.linear import LinearModel
from clipshelf.operators.lineage import written
from clipshelf.operators.picks import last_per_key
from clipshelf.plans.offers import OBSERVATION_ORDER, parse_offers
from clipshelf.sources.workspace import Workspace

# Log transforms reduce the impact of outliers such as misparsed rates and extreme prices or stock levels.
_LISTING_FEATURES = {
    "log_price": "log1p(price)",
    "log_seller_rate": "log1p(seller_rate)",
    "log_default_rate": "log1p(default_rate)",
    "log_stock": "log1p(stock)",
    "rating": "if(shop_rating between 0 and 5, shop_rating, null)",
    "has_video": "int(array_size(video_info_list) > 0)",
}

MODEL = LinearModel(
    "sales_model", "gaussian", tuple(_LISTING_FEATURES), ("keyword",), prior_rows=10
)


def build_sales_examples(parsed_offers: DataFrame) -> DataFrame:
    """Return each item's latest listing, labelled with its log sales. Ids divisible by 5 are held out."""
    listings = parsed_offers.filter("item_id is not null").selectExpr(
        "item_id",
        *OBSERVATION_ORDER,
        "historical_sold",
        "lower(keyword) as keyword",
        *(f"{expression} as {name}" for name, expression in _LISTING_FEATURES.items()),
    )
    return (
        last_per_key(listings, ["item_id"], OBSERVATION_ORDER)
        .filter("historical_sold >= 0")
        .selectExpr(
            "*", "item_id % 5 = 0 as held_out", "log1p(historical_sold) as label"
        )
        .drop("historical_sold", *OBSERVATION_ORDER)
    )


def sales_model(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Predict each item's sales from its listing, to identify promising items that the sales rule rejects.

    The evaluation metric is RMSE, reported alongside a baseline that always predicts the training mean.
    """
    workspace = Workspace(spark, inputs, store)
    examples = written(build_sales_examples(parse_offers(workspace.read("offers"))))
    predictions = MODEL.fit_and_score(workspace, examples)
    predictions = predictions.selectExpr(
        "item_id", "held_out", "label as log_sold", "prediction as predicted"
    )
    predictions = workspace.save("sales_predictions", predictions).read()

    training_mean = examples.filter("not held_out").agg(avg("label")).scalar()
    metrics = (
        predictions.filter("held_out")
        .withColumn("mean", training_mean)
        .selectExpr(
            "count(*) as held_out_items",
            "sqrt(avg(pow(predicted - log_sold, 2))) as error",
            "sqrt(avg(pow(mean - log_sold, 2))) as error_of_mean",
        )
    )
    workspace.save("sales_model_quality", metrics)
    return predictions
