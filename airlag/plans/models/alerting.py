"""Delay alert classifier with leakage-free features and a decision cutoff tuned for high recall."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.calendar import calendar_features
from airlag.functions.model_inputs import log_volume, sample_weight
from airlag.functions.risk import ALERT_CUTOFF, DELAY_THRESHOLD, is_delayed
from airlag.operators.ranking import latest_per_key
from airlag.operators.running import with_row_number
from airlag.plans.evaluation.cutoffs import MIN_RECALL, RECALL_GRID, recall_first_cutoff
from airlag.plans.features.encoding import fit_encoding, with_encoded_codes
from airlag.plans.features.series import build_future_month_features, with_lag_features
from airlag.plans.features.splits import (
    FIRST_TRAINING_YEAR,
    guarded_split,
    collect_distinct_periods,
)
from airlag.plans.ingest.history import coerce_history
from airlag.plans.medallion.silver import (
    materialize_monthly_rates,
    filter_valid_reports,
)
from airlag.plans.models.classifier import (
    CutoffPolicy,
    TrainedClassifier,
    train_classifier,
)
from airlag.plans.models.learners import (
    TrainingData,
    TreeSettings,
    prepare_training_data,
)
from airlag.plans.models.runs import (
    SavedRun,
    load_or_train,
    load_run,
    get_session_runs_dir,
)
from airlag.schema import (
    CALENDAR_FEATURES,
    LAG_FEATURES,
    ROUTE,
    ROUTE_MONTH,
    TRAINING_COLUMNS,
    VOLUME_FEATURES,
    YEAR_MONTH,
    require_columns,
)
from airlag.sources import files
from airlag.sources.csv_files import read_csv, write_csv
from airlag.sources.datasets import read_path, table_path
from airlag.sources.workspace import materialize, new_scratch_path

ENCODED_CODES = ["carrier_encoded", "airport_encoded"]
ALERT_FEATURES = [
    *YEAR_MONTH,
    *CALENDAR_FEATURES,
    *ENCODED_CODES,
    *VOLUME_FEATURES,
    *LAG_FEATURES,
]
# The month that the named queries score.
TARGET_YEAR, TARGET_MONTH = 2026, 2
SUMMARY_ROWS = 10


@dataclass(frozen=True)
class AlertSettings:
    """Label threshold, minimum recall, sample weighting and training years (no upper bound by default)."""

    target_threshold: float = DELAY_THRESHOLD
    min_recall: float = MIN_RECALL
    weighting: str = "sqrt_flights"
    first_year: int = FIRST_TRAINING_YEAR
    last_year: int | None = None


# The named queries train only on years before the target year.
QUERY_SETTINGS = AlertSettings(last_year=TARGET_YEAR - 1)


@dataclass(frozen=True)
class AlertTrainingData:
    """Prepared training data and its carrier and airport encoding, reusable across backends."""

    data: TrainingData
    encoding: DataFrame
    settings: AlertSettings

    def train(
        self,
        runs: str,
        trees: TreeSettings = TreeSettings(),
        backend: str = "boosted_trees",
        run_id: str | None = None,
    ) -> TrainedClassifier:
        select_cutoff = partial(
            recall_first_cutoff, min_recall=self.settings.min_recall
        )
        policy = CutoffPolicy(select_cutoff, fallback=RECALL_GRID[0] / 100, strict=True)
        notes = vars(self.settings)
        return train_classifier(
            self.data,
            runs,
            policy,
            trees,
            backend,
            run_id,
            notes,
            encoding=self.encoding,
        )


def within_years(first_year: int, last_year: int | None) -> Column:
    return (
        F.col("year") >= first_year
        if last_year is None
        else F.col("year").between(first_year, last_year)
    )


def read_history(
    spark: SparkSession, source: str, first_year: int, last_year: int | None
) -> DataFrame:
    """Read history from CSV or a `.parquet` table of its raw strings, deduplicated by route-month.

    The source has no timestamps to order duplicates by, so the report with the most flights is kept.
    """
    raw_df = (
        read_path(spark, source)
        if source.endswith(".parquet")
        else read_csv(spark, source, TRAINING_COLUMNS)
    )
    require_columns(raw_df.columns, TRAINING_COLUMNS, source)
    deduped_df = latest_per_key(
        filter_valid_reports(coerce_history(raw_df)),
        ROUTE_MONTH,
        ["arr_flights", "arr_del15"],
    )
    return materialize_monthly_rates(
        deduped_df.filter(within_years(first_year, last_year))
    )


def _with_row_features(lagged_df: DataFrame, encoding: DataFrame) -> DataFrame:
    features = {
        **calendar_features(F.col("month")),
        "log_arr_flights": log_volume("arr_flights"),
    }
    return with_encoded_codes(lagged_df, encoding).withColumns(features)


def prepare_alert_training(
    history: DataFrame, settings: AlertSettings = AlertSettings()
) -> AlertTrainingData:
    """Label, weight and split route-months, and add features that use earlier months only."""
    training_cols = {
        "split": guarded_split(collect_distinct_periods(history)),
        "label": is_delayed(settings.target_threshold),
        "weight": sample_weight("arr_flights", settings.weighting),
    }
    encoding = materialize(fit_encoding(history))
    examples = _with_row_features(with_lag_features(history), encoding).withColumns(
        training_cols
    )
    return AlertTrainingData(
        prepare_training_data(materialize(examples), ALERT_FEATURES), encoding, settings
    )


def score_routes(
    history: DataFrame, run: SavedRun, year: int, month: int, cutoff: float
) -> DataFrame:
    """Return each route's `probability` of a high-delay month, with `prediction` 1 at or above the cutoff."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be within 1-12, not {month}")
    encoding = history.sparkSession.read.parquet(run.artifact("encoding"))
    scored_df = run.predictor.score(
        _with_row_features(build_future_month_features(history, year, month), encoding)
    )
    return materialize(
        scored_df.select(
            *ROUTE_MONTH,
            "probability",
            (F.col("probability") >= cutoff).cast("int").alias("prediction"),
        )
    )


def write_month_report(
    history: DataFrame, run: SavedRun, target: str, year: int, month: int, cutoff: float
) -> DataFrame:
    """Write the routes, riskiest first, to `<target>/report` and a digest to `<target>/summary.json`."""
    scored_df = score_routes(history, run, year, month, cutoff).withColumn(
        "risk_score", 100 * F.col("probability")
    )
    report = materialize(
        with_row_number(scored_df, [], [F.desc("probability"), *ROUTE]).drop(
            "group_size"
        )
    )
    write_csv(report.orderBy("place"), f"{target}/report")

    row_count, alert_count = report.agg(F.count("*"), total("prediction")).first()
    summary = {
        "generated_at": datetime.now(UTC).isoformat(),
        "run_id": run.run_id,
        "year": year,
        "month": month,
        "cutoff": cutoff,
        "rows": row_count,
        "alerts": alert_count,
        "riskiest": [
            row.asDict() for row in report.orderBy("place").take(SUMMARY_ROWS)
        ],
    }
    files.write_json(history.sparkSession, f"{target}/summary.json", summary)
    return report


def train_alert_model(
    spark: SparkSession,
    source: str,
    runs: str,
    settings: AlertSettings = AlertSettings(),
    trees: TreeSettings = TreeSettings(),
) -> dict:
    """Train the alert model on CSV history and save it as a new run."""
    history = read_history(spark, source, settings.first_year, settings.last_year)
    return prepare_alert_training(history, settings).train(runs, trees).run.details


def score_month(
    spark: SparkSession,
    source: str,
    run: str,
    target: str,
    year: int,
    month: int,
    cutoff: float = ALERT_CUTOFF,
) -> DataFrame:
    """Score every route in the CSV history for one month with a saved run, and write the alert report."""
    saved_run = load_run(spark, run)
    history = read_history(
        spark, source, saved_run.details["settings"]["first_year"], last_year=None
    )
    return write_month_report(history, saved_run, target, year, month, cutoff).orderBy(
        "place"
    )


def _get_history_and_runs_dir(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    source = table_path(data_dir, "history_csv")
    settings = QUERY_SETTINGS
    return read_history(
        spark, source, settings.first_year, settings.last_year
    ), get_session_runs_dir(spark, "alert", source)


def train_recall_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an alert model, and return every example with its split and score."""
    history, runs = _get_history_and_runs_dir(spark, data_dir)
    return prepare_alert_training(history, QUERY_SETTINGS).train(runs).scored


def month_alert_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target month's alert report with this application's saved model, training one if needed."""
    history, runs = _get_history_and_runs_dir(spark, data_dir)
    run = load_or_train(
        spark,
        runs,
        lambda: prepare_alert_training(history, QUERY_SETTINGS).train(runs).run,
    )
    return write_month_report(
        history,
        run,
        new_scratch_path(spark, "alerts"),
        TARGET_YEAR,
        TARGET_MONTH,
        ALERT_CUTOFF,
    )
