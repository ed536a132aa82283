"""Monitor model drift by comparing served predictions with the actual delays reported later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.coercion import null_to_empty
from airlag.functions.risk import is_delayed
from airlag.operators.lookup import join_lookup
from airlag.operators.running import with_running_totals
from airlag.plans.evaluation.curves import roc_auc
from airlag.plans.evaluation.cutoffs import PRODUCTION_CUTOFF, Confusion
from airlag.plans.evaluation.scores import class_count_aggs
from airlag.plans.medallion.silver import read_silver
from airlag.schema import ROUTE_MONTH
from airlag.sources.datasets import read_table

# A model needs retraining if its ROC-AUC for a year falls below this threshold.
MIN_ROC_AUC = 0.7
_MODEL_YEAR = ["model_version", "year"]


def evaluate_served_predictions(
    prediction_log: DataFrame,
    silver: DataFrame,
    cutoff: float = PRODUCTION_CUTOFF,
    min_roc_auc: float = MIN_ROC_AUC,
) -> DataFrame:
    """Count logged predictions per model version and year, and evaluate those with ground-truth labels."""
    predictions = prediction_log.filter(
        F.col("year").isNotNull() & F.col("prediction").between(0.0, 1.0)
    )
    predictions = predictions.select(
        "request_id",
        *ROUTE_MONTH,
        "prediction",
        null_to_empty("model_version").alias("model_version"),
    )
    labeled = join_lookup(
        predictions,
        silver.select(*ROUTE_MONTH, is_delayed().alias("label")),
        ROUTE_MONTH,
        "request_id",
    )
    counts_by_score = labeled.groupBy(*_MODEL_YEAR, "prediction").agg(
        F.count("*").alias("answers"), *class_count_aggs()
    )

    is_alert = F.col("prediction") >= cutoff
    positives = F.col("positives")
    negatives = F.col("negatives")
    confusion = Confusion(
        tp=total(F.when(is_alert, positives)),
        tn=total(F.when(~is_alert, negatives)),
        fp=total(F.when(is_alert, negatives)),
        fn=total(F.when(~is_alert, positives)),
    )
    metrics = confusion.metrics("accuracy", "precision", "recall")
    return (
        with_running_totals(
            counts_by_score, _MODEL_YEAR, [F.desc("prediction")], ["positives"]
        )
        .groupBy(*_MODEL_YEAR)
        .agg(
            F.sum("answers").alias("answers"),
            confusion.examples.alias("matched"),
            F.sum(positives).alias("positives"),
            *(
                F.when(confusion.examples > 0, value).alias(name)
                for name, value in metrics.items()
            ),
            roc_auc().alias("roc_auc"),
        )
        .withColumn("degraded", F.round("roc_auc", 12) < min_roc_auc)
    )


def served_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly metrics for each served model version, flagging years with degraded performance."""
    return evaluate_served_predictions(
        read_table(spark, data_dir, "prediction_log"), read_silver(spark, data_dir)
    )
