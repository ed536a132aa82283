"""Save and load training runs. Each run is a directory, and is complete once its `metrics.json` exists."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airlag.plans.models.learners import BACKENDS, Predictor
from airlag.sources import files
from airlag.sources.workspace import get_shared_folder

METRICS_FILE = "metrics.json"


class RunNotFoundError(FileNotFoundError):
    """Raised when no completed training run exists at the given path."""


@dataclass(frozen=True)
class SavedRun:
    """A predictor and the contents of its run's metrics file."""

    folder: str
    predictor: Predictor
    details: dict

    @property
    def run_id(self) -> str:
        return self.details["run_id"]

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return (feature, importance) pairs in descending order of importance."""
        return sorted(
            self.details["importances"].items(), key=lambda item: (-item[1], item[0])
        )

    def artifact(self, name: str) -> str:
        """Return the path of the `model` artifact or of a table saved with it."""
        return f"{self.folder}/{self.details['artifacts']}/{name}"


def generate_run_id(backend: str) -> str:
    """Generate a time-sortable run ID, with microsecond precision to avoid collisions between concurrent runs."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S.%f}_{backend}"


def save_run(
    spark: SparkSession,
    runs_dir: str,
    run_id: str,
    predictor: Predictor,
    metadata: dict,
    **tables: DataFrame,
) -> SavedRun:
    """Save a predictor, the `tables` needed for scoring, and `metadata` in a new directory under `runs_dir`.

    Each attempt writes to its own artifacts directory, so an interrupted attempt doesn't block a retry.
    """
    details = {
        "run_id": run_id,
        "backend": predictor.backend,
        "trained_at": datetime.now(UTC).isoformat(),
        "train_seconds": predictor.train_seconds,
        "artifacts": f"artifacts-{uuid4().hex[:8]}",
        "features": list(predictor.medians),
        "medians": predictor.medians,
        "importances": predictor.importances(),
        "branching_trees": predictor.branching_trees(),
        **metadata,
    }
    run = SavedRun(f"{runs_dir}/{run_id}", predictor, details)
    predictor.model.save(run.artifact("model"))
    for name, table_df in tables.items():
        table_df.write.parquet(run.artifact(name))
    files.write_json(spark, f"{run.folder}/{METRICS_FILE}", details)
    return run


def load_run(spark: SparkSession, path: str) -> SavedRun:
    """Load the run at `path`, or the latest completed run if `path` is a directory of runs."""
    candidates = [
        path,
        *(f"{path}/{name}" for name in reversed(files.list_names(spark, path))),
    ]
    run_dir = next(
        (
            candidate
            for candidate in candidates
            if files.exists(spark, f"{candidate}/{METRICS_FILE}")
        ),
        None,
    )
    if run_dir is None:
        raise RunNotFoundError(f"no trained model at {path}; run a training job first")
    details = files.read_json(spark, f"{run_dir}/{METRICS_FILE}")
    model = BACKENDS[details["backend"]].model_type.load(
        f"{run_dir}/{details['artifacts']}/model"
    )
    medians = {name: details["medians"][name] for name in details["features"]}
    return SavedRun(
        run_dir,
        Predictor(details["backend"], model, medians, details["train_seconds"]),
        details,
    )


def get_session_runs_dir(spark: SparkSession, model_name: str, source_path: str) -> str:
    """Return the directory where this Spark application's named queries save runs of `model_name`.

    The directory name includes a hash of the data files at `source_path`, with their sizes and
    modification times, so a model is never reused after its training data changes.
    """
    return f"{get_shared_folder(spark)}/{model_name}-runs-{files.short_digest(files.list_data_files(spark, source_path))}"


def load_or_train(
    spark: SparkSession, runs_dir: str, train_fn: Callable[[], SavedRun]
) -> SavedRun:
    """Load the latest run in `runs_dir`, calling `train_fn` only if none exists."""
    try:
        return load_run(spark, runs_dir)
    except RunNotFoundError:
        return train_fn()
