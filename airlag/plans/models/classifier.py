"""Shared classifier training pipeline: fit, score, evaluate, select a cutoff and save."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.plans.evaluation.curves import ranking_quality
from airlag.plans.models.learners import CLASSIFIERS, TrainingData, TreeSettings, fit
from airlag.plans.models.runs import SavedRun, generate_run_id, save_run
from airlag.schema import ROUTE_MONTH
from airlag.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CutoffPolicy:
    """Cutoff selection function, fallback for an empty validation split, and whether to use `>` rather than `>=`."""

    choose: Callable[[DataFrame], DataFrame]
    fallback: float
    strict: bool


@dataclass(frozen=True)
class TrainedClassifier:
    """A saved run and its scored examples, with `probability`, `cutoff` and the `predicted` class."""

    run: SavedRun
    scored: DataFrame


def train_classifier(
    data: TrainingData,
    runs_dir: str,
    policy: CutoffPolicy,
    settings: TreeSettings,
    backend: str = "boosted_trees",
    run_id: str | None = None,
    notes: dict | None = None,
    **artifacts: DataFrame,
) -> TrainedClassifier:
    """Train on `data` and save the run and its `artifacts` under `runs_dir`, merging `notes` into its settings."""
    if backend not in CLASSIFIERS:
        raise ValueError(
            f"backend must be one of {', '.join(CLASSIFIERS)}, not {backend!r}"
        )
    run_id = run_id or generate_run_id(backend)
    predictor = fit(data, backend, settings)
    scores = predictor.score(data.rows).select(
        *ROUTE_MONTH, "split", "label", "probability"
    )
    scores = materialize(scores.withColumn("run_id", F.lit(run_id)))

    split_metrics = ranking_quality(scores).drop("run_id").collect()
    cutoff_row = policy.choose(scores).drop("run_id").first()
    run_details = {
        "settings": {**asdict(settings), **(notes or {})},
        "null_counts": data.null_counts,
        "splits": {row["split"]: row.asDict() for row in split_metrics},
        "cutoff": cutoff_row.asDict() if cutoff_row else {"cutoff": policy.fallback},
    }
    log.info("run %s: %s", run_id, run_details)
    run = save_run(
        scores.sparkSession, runs_dir, run_id, predictor, run_details, **artifacts
    )

    cutoff = run_details["cutoff"]["cutoff"]
    probability = F.col("probability")
    is_positive = probability > cutoff if policy.strict else probability >= cutoff
    prediction_cols = {"cutoff": F.lit(cutoff), "predicted": is_positive.cast("int")}
    return TrainedClassifier(run, scores.drop("run_id").withColumns(prediction_cols))


def get_split_metric(run: SavedRun, split: str, metric: str) -> float | None:
    """Return a metric for the given split, or None if the split had no rows."""
    return run.details["splits"].get(split, {}).get(metric)
