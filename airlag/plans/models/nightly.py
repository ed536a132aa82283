"""Nightly job: retrain the alert model on ingested history and score the upcoming month."""

import json
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import period, month_index
from airlag.functions.risk import alert_level, percent_risk_score
from airlag.plans.evaluation.curves import HELD_OUT_AUC_METRICS
from airlag.plans.medallion.silver import clean_reports, materialize_monthly_rates
from airlag.plans.models.alerting import (
    QUERY_SETTINGS,
    TARGET_MONTH,
    TARGET_YEAR,
    AlertSettings,
    prepare_alert_training,
    score_routes,
    within_years,
)
from airlag.plans.models.classifier import get_split_metric
from airlag.plans.models.learners import TreeSettings
from airlag.plans.models.runs import SavedRun, load_or_train, generate_run_id
from airlag.schema import ROUTE_MONTH
from airlag.sources.datasets import read_path, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path

_RUN_SCHEMA = """
    run_id string, trained_at timestamp, folder string, settings string, train_rows bigint, val_rows bigint,
    test_rows bigint, val_roc_auc double, val_pr_auc double, test_roc_auc double, test_pr_auc double, cutoff double
"""


def run_metadata(spark: SparkSession, run: SavedRun) -> DataFrame:
    """Return a single-row DataFrame with a run's settings (as JSON), split sizes, held-out metrics and cutoff."""
    row = {
        "run_id": run.run_id,
        "trained_at": datetime.fromisoformat(run.details["trained_at"]),
        "folder": run.folder,
        "settings": json.dumps(run.details["settings"]),
        **{
            f"{split}_rows": get_split_metric(run, split, "n_samples")
            for split in ("train", "val", "test")
        },
        **{
            name: get_split_metric(run, *metric_key)
            for name, metric_key in HELD_OUT_AUC_METRICS.items()
        },
        "cutoff": run.details["cutoff"]["cutoff"],
    }
    return spark.createDataFrame([row], _RUN_SCHEMA)


def retrain_and_score(
    spark: SparkSession,
    source: str,
    target: str,
    year: int,
    month: int,
    run_id: str | None = None,
    settings: AlertSettings = AlertSettings(),
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Retrain on ingested reports from all earlier months, score every route for a month, and write the results.

    `target` contains the `runs` directory and the `run_metadata`, `predictions` and `alerts` tables,
    each partitioned by run. Rerunning a `run_id` reuses its saved model and overwrites its partitions,
    so an interrupted job can be retried without creating duplicates.
    """
    run_id = run_id or generate_run_id("boosted_trees")
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
        raise ValueError(
            f"a run id may only hold letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    raw_df = read_path(spark, source).filter(
        within_years(settings.first_year, settings.last_year)
    )
    history = materialize_monthly_rates(
        clean_reports(raw_df.filter(period() < month_index(year, month)))
    )
    run = load_or_train(
        spark,
        f"{target}/runs/{run_id}",
        lambda: prepare_alert_training(history, settings)
        .train(f"{target}/runs", trees, run_id=run_id)
        .run,
    )

    cutoff = run.details["cutoff"]["cutoff"]
    risk_score = percent_risk_score(F.col("probability"))
    predictions = score_routes(history, run, year, month, cutoff).select(
        F.lit(run_id).alias("run_id"),
        *ROUTE_MONTH,
        "probability",
        F.lit(cutoff).alias("cutoff"),
        "prediction",
        risk_score.alias("risk_score"),
        alert_level(risk_score).alias("alert_level"),
    )
    outputs = {
        "run_metadata": run_metadata(spark, run),
        "predictions": predictions,
        "alerts": predictions.filter(F.col("prediction") == 1),
    }
    for table_name, df in outputs.items():
        VersionedTable(
            spark, f"{target}/{table_name}", partition_by="run_id"
        ).replace_partitions(df, [run_id])
    return predictions


def nightly_retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job for the target month and return the stored predictions."""
    source = table_path(data_dir, "flights")
    target = new_scratch_path(spark, "nightly")
    return retrain_and_score(
        spark, source, target, TARGET_YEAR, TARGET_MONTH, settings=QUERY_SETTINGS
    )
