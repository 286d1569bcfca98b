"""Predict which publish attempts will be cancelled, using features available before posting."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log1p, unix_micros, when

from clipshelf.functions.dates import utc_hour
from clipshelf.models.linear import LinearModel
from clipshelf.operators.lineage import written
from clipshelf.sources.workspace import Workspace

MODEL = LinearModel(
    "upload_failure_model",
    "binomial",
    ("log_bytes",),
    ("account", "hour"),
    prior_rows=50,
)


def build_attempt_examples(attempts: DataFrame) -> DataFrame:
    """Return one example per uploaded or cancelled attempt, labelled 1 if cancelled.

    The last quarter of the time range is held out, so the model is evaluated on data later than its training set.
    """
    finished = attempts.filter("status in ('uploaded', 'cancelled')").withColumn(
        "micros", unix_micros("started_at")
    )
    cutoff = finished.selectExpr(
        "min(micros) + 3 * (max(micros) - min(micros)) div 4"
    ).scalar()
    return finished.dropDuplicates(["attempt_id"]).select(
        "attempt_id",
        (col("micros") > cutoff).alias("held_out"),
        expr("double(status = 'cancelled') as label"),
        log1p("file_bytes").alias("log_bytes"),
        "account",
        utc_hour("started_at").alias("hour"),
    )


def upload_failure_model(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Predict each attempt's cancellation probability from its file size, hour and account.

    The evaluation metric is ROC AUC, which is null unless the held-out attempts include both classes.
    """
    workspace = Workspace(spark, inputs, store)
    predictions = MODEL.fit_and_score(
        workspace, written(build_attempt_examples(workspace.read("publish_attempts")))
    )
    predictions = predictions.selectExpr(
        "attempt_id", "held_out", "label = 1 as cancelled", "prediction as risk"
    )
    predictions = workspace.save("upload_risks", predictions).read()

    held_out_df = predictions.filter("held_out").selectExpr(
        "risk", "double(cancelled) as label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(held_out_df)
    metrics = held_out_df.agg(
        count("*").alias("held_out_attempts"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
    workspace.save("upload_failure_model_quality", metrics)
    return predictions
