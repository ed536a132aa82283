"""Train several alert model backends on the same data and compare their metrics."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airlag.plans.evaluation.curves import HELD_OUT_AUC_METRICS
from airlag.plans.models.alerting import (
    QUERY_SETTINGS,
    AlertSettings,
    AlertTrainingData,
    prepare_alert_training,
    read_history,
)
from airlag.plans.models.classifier import get_split_metric
from airlag.plans.models.learners import CLASSIFIERS, TreeSettings
from airlag.sources.csv_files import write_csv
from airlag.sources.datasets import table_path
from airlag.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = """
    backend string, status string, run_id string, train_seconds double, val_roc_auc double, val_pr_auc double,
    test_roc_auc double, test_pr_auc double, recommended_cutoff double, error string
"""


def _evaluate_backend(
    training: AlertTrainingData, backend: str, runs: str, trees: TreeSettings
) -> dict:
    try:
        run = training.train(runs, trees, backend).run
    except Exception as error:
        log.warning("backend %s failed: %s", backend, error)
        return {
            "backend": backend,
            "status": "error",
            "error": f"{type(error).__name__}: {error}",
        }
    return {
        "backend": backend,
        "status": "ok",
        "run_id": run.run_id,
        "train_seconds": run.predictor.train_seconds,
        **{
            name: get_split_metric(run, *metric_key)
            for name, metric_key in HELD_OUT_AUC_METRICS.items()
        },
        "recommended_cutoff": run.details["cutoff"]["cutoff"],
    }


def compare_backends(
    spark: SparkSession,
    source: str,
    runs: str,
    target: str,
    backends: Sequence[str] = tuple(CLASSIFIERS),
    settings: AlertSettings = AlertSettings(),
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Save one run per backend and write the comparison as CSV. Backend failures are recorded as error rows."""
    training = prepare_alert_training(
        read_history(spark, source, settings.first_year, settings.last_year), settings
    )
    # Boosting runs many small sequential jobs, leaving capacity to train the other backends concurrently.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_evaluate_backend),
                training,
                backend,
                runs,
                trees,
            )
            for backend in dict.fromkeys(backends)
        ]
    comparison = spark.createDataFrame(
        [future.result() for future in futures], _COMPARISON_SCHEMA
    )
    write_csv(comparison.orderBy("backend"), target)
    return comparison


def backend_comparison(
    spark: SparkSession,
    data_dir: str,
    backends: Sequence[str] = (*CLASSIFIERS, "unknown"),
) -> DataFrame:
    """Return the backend comparison. The default list ends with an unsupported name, which yields an error row."""
    source = table_path(data_dir, "history_csv")
    scratch_dir = new_scratch_path(spark, "backends")
    return compare_backends(
        spark,
        source,
        f"{scratch_dir}/runs",
        f"{scratch_dir}/comparison",
        backends,
        QUERY_SETTINGS,
    )
