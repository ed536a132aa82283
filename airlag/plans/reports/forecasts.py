"""Views of the stored forecasts, using only the latest version of each route-month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.arithmetic import safe_divide, rounded_percent
from airlag.functions.filters import matching
from airlag.functions.risk import LEVELS
from airlag.operators.ranking import top_n, top_per_group
from airlag.operators.running import with_row_number
from airlag.plans.features.encoding import rank_distinct_codes
from airlag.schema import (
    FORECAST_VALUES,
    FORECAST_YEAR,
    ORIGIN_MONTH,
    TOP_FEATURES,
    YEAR_MONTH,
)
from airlag.sources.datasets import read_path, read_table, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path

SEVERITY_ORDER = LEVELS[::-1]
# Forecasts at or above this probability count as delayed in the statistics.
CLASSIFICATION_CUTOFF = 0.47
# Maximum number of rows returned by a search.
SEARCH_LIMIT = 5000
# Default filters for the `forecast_search` query.
SEARCH_CARRIER, SEARCH_MONTH = "Q7X", 7


def get_latest_forecasts(
    predictions_df: DataFrame, through: str = FORECAST_VALUES[-1]
) -> DataFrame:
    """Deduplicate to the latest row per route-month, with a count of its stored `versions`.

    Ties on `created_at` are broken by the value columns in schema order, so the result is deterministic.
    Later columns can't affect the values chosen for earlier ones, so those after `through` are pruned from the scan.
    """
    value_cols = FORECAST_VALUES[: FORECAST_VALUES.index(through) + 1]
    latest_record = F.max(F.struct(*dict.fromkeys(["created_at", *value_cols])))
    return (
        predictions_df.groupBy("origin_airport", "carrier", *YEAR_MONTH)
        .agg(latest_record.alias("newest"), F.count("*").alias("versions"))
        .select(*ORIGIN_MONTH, *(f"newest.{name}" for name in value_cols), "versions")
    )


def read_forecasts(
    spark: SparkSession, data_dir: str, through: str, year: int | None = None
) -> DataFrame:
    """Read the latest forecasts from `data_dir`, optionally filtered to one year."""
    return get_latest_forecasts(
        read_table(spark, data_dir, "ml_predictions"), through
    ).filter(matching(year=year))


def forecast_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of latest forecasts, partitioned by year and bucketed by route."""
    return VersionedTable(
        spark, path, partition_by="year", bucket_by=["carrier", "origin_airport"]
    )


def compact_forecasts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite `target` with the latest forecasts from `source`, dropping superseded versions."""
    return forecast_table(spark, target).replace(
        get_latest_forecasts(read_path(spark, source))
    )


def _count_risk_category(level: str) -> Column:
    return F.count_if(F.col("risk_category") == level)


def _mean_risk_aggs() -> list[Column]:
    return [
        F.avg("predicted_delay_rate").alias("avg_predicted_delay"),
        F.avg("risk_score").alias("avg_risk_score"),
    ]


def monitoring_summary(forecasts: DataFrame) -> DataFrame:
    """Return a single row of summary metrics, all 0 if there are no forecasts."""
    total_count = F.count("*")
    return forecasts.agg(
        total_count.alias("total_predictions"),
        *(
            _count_risk_category(level).alias(f"{level}_risk_routes")
            for level in SEVERITY_ORDER
        ),
        F.count_distinct("carrier").alias("carriers_analyzed"),
        F.count_distinct("origin_airport").alias("airports_analyzed"),
        *_mean_risk_aggs(),
        *(
            safe_divide(100 * _count_risk_category(level), total_count).alias(
                f"{level}_risk_percentage"
            )
            for level in ("high", "critical")
        ),
    ).fillna(0)


def risk_by_month(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy("month").agg(
        F.count("*").alias("forecasts"),
        *_mean_risk_aggs(),
        F.sum("arr_flights").alias("total_flights"),
        *(_count_risk_category(level).alias(f"n_{level}") for level in SEVERITY_ORDER),
    )


def risk_by_category(
    forecasts: DataFrame, cutoff: float = CLASSIFICATION_CUTOFF
) -> DataFrame:
    """Compute statistics overall (`place` 0) and per risk category, ranking the most severe first and unknown ones last."""
    probability = F.col("predicted_delay_rate")
    above_cutoff_count = F.count_if(probability >= cutoff)
    agg_exprs = [
        F.count("*").alias("forecasts"),
        above_cutoff_count.alias("above_cutoff"),
        rounded_percent(above_cutoff_count, F.count("*")).alias("above_cutoff_pct"),
        F.avg(probability).alias("avg_probability"),
        F.min(probability).alias("min_probability"),
        F.max(probability).alias("max_probability"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_distinct("carrier").alias("carriers"),
        F.count_distinct("origin_airport").alias("airports"),
    ]
    severity_position = F.array_position(
        F.lit(SEVERITY_ORDER), F.col("risk_category")
    ).cast("int")
    rank = F.when(severity_position > 0, severity_position).otherwise(
        len(SEVERITY_ORDER) + 1
    )
    overall_df = forecasts.agg(
        F.lit(0).alias("place"), F.lit("all").alias("risk_category"), *agg_exprs
    ).fillna(0)
    return overall_df.unionByName(
        forecasts.groupBy(rank.alias("place"), "risk_category").agg(*agg_exprs)
    )


def search(
    forecasts: DataFrame,
    carrier: str | None = None,
    origin_airport: str | None = None,
    risk_category: str | None = None,
    month: int | None = None,
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return the first `limit` forecasts, in chronological order, that match all given filters."""
    predicate = matching(
        carrier=carrier,
        origin_airport=origin_airport,
        risk_category=risk_category,
        month=month,
    )
    output_cols = [
        "predicted_delay_rate",
        "risk_score",
        "risk_category",
        "arr_flights",
        "model_version",
        "confidence",
    ]
    matched_df = top_n(
        forecasts.filter(predicate), [*YEAR_MONTH, "carrier", "origin_airport"], limit
    )
    return matched_df.select("place", *ORIGIN_MONTH, *output_cols)


def explain_routes(
    forecasts: DataFrame, carrier: str | None = None, origin_airport: str | None = None
) -> DataFrame:
    """Return the matching forecasts with their top three features, numbered chronologically per route in `place`."""
    row_number = F.row_number().over(
        Window.partitionBy("origin_airport", "carrier").orderBy(*YEAR_MONTH)
    )
    top_feature_cols = [
        name for name in FORECAST_VALUES if name.startswith("top_feature")
    ]
    return forecasts.filter(
        matching(carrier=carrier, origin_airport=origin_airport)
    ).select(
        *ORIGIN_MONTH,
        row_number.alias("place"),
        "predicted_delay_rate",
        "risk_score",
        "risk_category",
        *top_feature_cols,
    )


def common_explanations(forecasts: DataFrame) -> DataFrame:
    """Rank ordered triples of top features by descending frequency, with their mean importances."""
    triples_df = forecasts.groupBy(*TOP_FEATURES).agg(
        F.count("*").alias("forecasts"),
        *(
            F.avg(f"{name}_importance").alias(f"avg_importance_{i}")
            for i, name in enumerate(TOP_FEATURES, 1)
        ),
    )
    return with_row_number(triples_df, [], [F.desc("forecasts"), *TOP_FEATURES]).drop(
        "group_size"
    )


def riskiest_routes(forecasts: DataFrame, count: int = 20) -> DataFrame:
    top_routes_df = top_per_group(
        forecasts,
        YEAR_MONTH,
        [F.desc("risk_score"), "carrier", "origin_airport"],
        count,
    )
    return top_routes_df.select(
        *YEAR_MONTH,
        "place",
        "carrier",
        "origin_airport",
        "risk_score",
        "predicted_delay_rate",
        "risk_category",
    )


def forecast_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the forecast table to one row per route and month, then write and return the result."""
    return compact_forecasts(
        spark,
        table_path(data_dir, "ml_predictions"),
        new_scratch_path(spark, "forecasts"),
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring summary of the latest forecasts."""
    return monitoring_summary(read_forecasts(spark, data_dir, through="risk_category"))


def forecast_monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics for the forecast year, with risk category counts for a heat map."""
    return risk_by_month(
        read_forecasts(spark, data_dir, through="arr_flights", year=FORECAST_YEAR)
    )


def forecast_classification_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics by risk category for the forecast year, including the share at or above the cutoff."""
    return risk_by_category(
        read_forecasts(spark, data_dir, through="risk_category", year=FORECAST_YEAR)
    )


def forecast_search(
    spark: SparkSession,
    data_dir: str,
    carrier: str = SEARCH_CARRIER,
    month: int = SEARCH_MONTH,
) -> DataFrame:
    """Return the forecasts for one carrier and calendar month across all years."""
    return search(
        read_forecasts(spark, data_dir, through="confidence"),
        carrier=carrier,
        month=month,
    )


def forecast_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct carriers and airports that have forecasts, sorted for filter menus."""
    return rank_distinct_codes(
        read_table(spark, data_dir, "ml_predictions").withColumnRenamed(
            "origin_airport", "airport"
        )
    )


def route_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's latest forecasts, numbered chronologically, with their top features."""
    return explain_routes(
        read_forecasts(spark, data_dir, through="top_feature_3_importance")
    )


def global_explainability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top-feature triples across the latest forecasts; `place` 1 is the most frequent."""
    return common_explanations(
        read_forecasts(spark, data_dir, through="top_feature_3_importance")
    )


def top_risk_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-risk routes for each forecast month."""
    return riskiest_routes(read_forecasts(spark, data_dir, through="risk_category"))
