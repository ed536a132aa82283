"""Confusion counts over a grid of cutoffs, and two cutoff selection policies."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import round_half_up, safe_divide, total
from airlag.operators.projection import stack_variants
from airlag.operators.ranking import top_per_group
from airlag.plans.evaluation.scores import RUN_SPLIT, class_count_aggs, read_scores

# Candidate cutoffs for each policy, in percent.
ACCURACY_GRID = range(10, 90)
RECALL_GRID = range(1, 61)
MIN_RECALL = 0.9
PRODUCTION_CUTOFF = 0.52

CONFUSION_COLUMNS = ["tp", "tn", "fp", "fn"]
ALERT_METRICS = ["alert_rate", "precision", "recall", "f1", "balanced_accuracy"]


@dataclass(frozen=True)
class Confusion:
    """The four cells of a confusion matrix, as columns."""

    tp: Column
    tn: Column
    fp: Column
    fn: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Confusion":
        return cls(*(F.col(prefix + cell) for cell in CONFUSION_COLUMNS))

    @property
    def examples(self) -> Column:
        return self.tp + self.tn + self.fp + self.fn

    def of_other_class(self) -> "Confusion":
        return Confusion(tp=self.tn, tn=self.tp, fp=self.fn, fn=self.fp)

    def metrics(self, *names: str) -> dict[str, Column]:
        """Return the requested metrics. A ratio with a zero denominator evaluates to 0."""
        recall = safe_divide(self.tp, self.tp + self.fn)
        specificity = safe_divide(self.tn, self.tn + self.fp)
        all_metrics = {
            "accuracy": safe_divide(self.tp + self.tn, self.examples),
            "alert_rate": safe_divide(self.tp + self.fp, self.examples),
            "precision": safe_divide(self.tp, self.tp + self.fp),
            "recall": recall,
            "specificity": specificity,
            "f1": safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn),
            "balanced_accuracy": (recall + specificity) / 2,
        }
        return {name: all_metrics[name] for name in names}


def confusion_by_cutoff(scores: DataFrame, grid: range, strict: bool) -> DataFrame:
    """Compute confusion counts per run, split and `cutoff_pct` in one pass over the examples.

    An example is predicted positive if its probability is >= the cutoff (> if `strict`). Examples are
    pre-aggregated by the highest whole-percent cutoff they pass, then the counts are exploded over the grid.
    """
    probability = F.col("probability")
    nearest_pct = round_half_up(100 * probability)
    passes_nearest = (
        probability > nearest_pct / 100 if strict else probability >= nearest_pct / 100
    )
    highest_passed_pct = F.when(passes_nearest, nearest_pct).otherwise(nearest_pct - 1)

    is_alert = F.col("passed") >= F.col("cutoff_pct")
    positives = F.col("positives")
    negatives = F.col("negatives")
    return (
        scores.groupBy(*RUN_SPLIT, highest_passed_pct.alias("passed"))
        .agg(*class_count_aggs())
        .withColumn(
            "cutoff_pct",
            F.explode(F.sequence(F.lit(grid[0]), F.lit(grid[-1]), F.lit(grid.step))),
        )
        .groupBy(*RUN_SPLIT, "cutoff_pct")
        .agg(
            total(F.when(is_alert, positives)).alias("tp"),
            total(F.when(~is_alert, negatives)).alias("tn"),
            total(F.when(is_alert, negatives)).alias("fp"),
            total(F.when(~is_alert, positives)).alias("fn"),
        )
    )


def _held_out_confusion_counts(
    scores: DataFrame, grid: range, strict: bool
) -> DataFrame:
    """Compute `val_` and `test_` confusion counts per run and `cutoff`, for runs with validation data."""
    splits = ["val", "test"]
    count_aggs = (
        total(F.when(F.col("split") == split, F.col(cell))).alias(f"{split}_{cell}")
        for split in splits
        for cell in CONFUSION_COLUMNS
    )
    return (
        confusion_by_cutoff(scores.filter(F.col("split").isin(splits)), grid, strict)
        .groupBy("run_id", (F.col("cutoff_pct") / 100).alias("cutoff"))
        .agg(*count_aggs)
        .filter(Confusion.named("val_").examples > 0)
    )


def most_accurate_cutoff(scores: DataFrame) -> DataFrame:
    """Select each run's lowest cutoff that maximizes validation accuracy, and report its test metrics."""
    val = Confusion.named("val_")
    candidates = _held_out_confusion_counts(scores, ACCURACY_GRID, strict=False)
    best = top_per_group(
        candidates, ["run_id"], [(val.tp + val.tn).desc(), "cutoff"], 1
    ).select(
        "run_id",
        "cutoff",
        val.metrics("accuracy")["accuracy"].alias("val_accuracy"),
        *(F.col(f"test_{cell}").alias(cell) for cell in CONFUSION_COLUMNS),
    )
    test = Confusion.named()
    return best.withColumns(
        test.metrics(
            "accuracy", "precision", "recall", "specificity", "f1", "balanced_accuracy"
        )
    )


def recall_first_cutoff(scores: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """Select each run's cutoff with the fewest alerts that still reaches `min_recall` on validation.

    If none qualifies, fall back to the lowest cutoff, which maximizes recall.
    """
    val = Confusion.named("val_")
    test = Confusion.named("test_")
    metrics = {
        **{f"val_{name}": value for name, value in val.metrics(*ALERT_METRICS).items()},
        **{
            f"test_{name}": F.when(test.examples > 0, value)
            for name, value in test.metrics(*ALERT_METRICS).items()
        },
    }
    candidates = _held_out_confusion_counts(
        scores, RECALL_GRID, strict=True
    ).withColumns(metrics)
    meets_min_recall = F.col("val_recall") >= min_recall
    sort_order = [F.when(meets_min_recall, F.col("cutoff")).desc_nulls_last(), "cutoff"]
    policy = F.when(meets_min_recall, "min_missed_with_recall_constraint").otherwise(
        "fallback_max_recall"
    )
    best = top_per_group(candidates, ["run_id"], sort_order, 1)
    return best.select("run_id", policy.alias("policy"), "cutoff", *metrics)


def alert_trade_off(scores: DataFrame, grid: range = RECALL_GRID) -> DataFrame:
    """Compute alert volume, precision, recall and related metrics for each cutoff in the grid."""
    confusion = Confusion.named()
    metrics = {
        "alerts": confusion.tp + confusion.fp,
        **confusion.metrics(*ALERT_METRICS),
    }
    return (
        confusion_by_cutoff(scores, grid, strict=True)
        .withColumns(metrics)
        .drop(*CONFUSION_COLUMNS)
    )


def per_class_report(scores: DataFrame, cutoff: float = PRODUCTION_CUTOFF) -> DataFrame:
    """Compute prediction counts, precision, recall and F1 per run, split and true label."""
    actual = F.col("label") == 1
    predicted = F.col("probability") >= cutoff
    conditions = {
        "tp": actual & predicted,
        "tn": ~actual & ~predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
    }
    counts = scores.groupBy(*RUN_SPLIT).agg(
        *(F.count_if(cond).alias(cell) for cell, cond in conditions.items())
    )

    def build_class_metrics(
        class_confusion: Confusion, predicted_0: Column, predicted_1: Column
    ) -> dict[str, Column]:
        return {
            "support": predicted_0 + predicted_1,
            "predicted_0": predicted_0,
            "predicted_1": predicted_1,
            "predicted_0_pct": 100 * predicted_0 / class_confusion.examples,
            "predicted_1_pct": 100 * predicted_1 / class_confusion.examples,
            **class_confusion.metrics("precision", "recall", "f1"),
        }

    cm = Confusion.named()
    metrics_by_class = {
        0: build_class_metrics(cm.of_other_class(), cm.tn, cm.fp),
        1: build_class_metrics(cm, cm.fn, cm.tp),
    }
    return counts.select(*RUN_SPLIT, stack_variants("label", metrics_by_class))


def accuracy_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's most accurate cutoff and its test confusion matrix."""
    return most_accurate_cutoff(read_scores(spark, data_dir))


def recall_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's highest cutoff with at least 90% validation recall on delayed months."""
    return recall_first_cutoff(read_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between alert volume and recall for cutoffs from 1% to 60%."""
    return alert_trade_off(read_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for every run and split at the production cutoff."""
    return per_class_report(read_scores(spark, data_dir))
