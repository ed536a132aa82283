"""Column names, data types and schema validation shared by all jobs."""

from collections.abc import Iterable

ROUTE = ["carrier", "airport"]
YEAR_MONTH = ["year", "month"]
ROUTE_MONTH = [*ROUTE, *YEAR_MONTH]
# Feature and forecast tables name the airport column `origin_airport`.
ORIGIN_MONTH = ["carrier", "origin_airport", *YEAR_MONTH]

# The fields of a monthly delay report, in source file order.
CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]
CAUSE_COUNTS = [f"{cause}_ct" for cause in CAUSES]
CAUSE_MINUTES = [f"{cause}_delay" for cause in CAUSES]
TEXT_FIELDS = ["carrier", "carrier_name", "airport", "airport_name"]
OUTCOME_MEASURES = [
    "arr_del15",
    *CAUSE_COUNTS,
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    *CAUSE_MINUTES,
]
MEASURES = ["arr_flights", *OUTCOME_MEASURES]
NUMERIC_FIELDS = [*YEAR_MONTH, *MEASURES]
REPORT_FIELDS = [*YEAR_MONTH, *TEXT_FIELDS, *MEASURES]
REPORT_TYPES = {
    **dict.fromkeys(YEAR_MONTH, "int"),
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **{
        measure: "double" if measure in CAUSE_COUNTS else "bigint"
        for measure in MEASURES
    },
}

# The input columns required for model training.
TRAINING_COLUMNS = ["year", "month", "carrier", "airport", "arr_flights", "arr_del15"]

# The production model's features, in feature vector order.
FEATURE_VERSION = "v3"
SEASON_FLAGS = ["is_summer", "is_winter", "is_holiday_season"]
CALENDAR_FEATURES = ["month_sin", "month_cos", *SEASON_FLAGS]
VOLUME_FEATURES = ["arr_flights", "log_arr_flights"]
LAG_FEATURES = [
    f"{series}_{lag}"
    for series in ("pair", "airport", "carrier")
    for lag in ("lag1", "lag3_mean", "expanding_mean")
]
MODEL_FEATURES = [
    *YEAR_MONTH,
    *CALENDAR_FEATURES,
    "carrier_id",
    "airport_id",
    *VOLUME_FEATURES,
    *LAG_FEATURES,
]

# The forecast year used by the named queries, and the forecast table's non-key columns.
FORECAST_YEAR = 2026
TOP_FEATURES = ["top_feature_1", "top_feature_2", "top_feature_3"]
FORECAST_VALUES = [
    "predicted_delay_rate",
    "prediction_lower",
    "prediction_upper",
    "risk_score",
    "risk_category",
    "arr_flights",
    *(name + suffix for name in TOP_FEATURES for suffix in ("", "_importance")),
    "model_version",
    "model_type",
    "confidence",
    "prediction_date",
    "created_at",
]


class SchemaError(ValueError):
    """Raised when a table is missing required columns or has columns that a job must not use."""


def require_columns(
    columns: Iterable[str], required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise `SchemaError` if any required columns are missing, listing them in sorted order."""
    missing_cols = sorted(set(required_cols) - set(columns))
    if missing_cols:
        raise SchemaError(
            f"{dataset_name} lacks required columns: {', '.join(missing_cols)}"
        )


def check_target_leakage(features: Iterable[str]) -> None:
    """Raise `SchemaError` if a feature leaks the target because it is only known after the month ends."""
    leaking_features = sorted(
        set(features) & {*OUTCOME_MEASURES, "delay_rate", "is_delayed"}
    )
    if leaking_features:
        raise SchemaError(
            f"features reveal the month's own delays: {', '.join(leaking_features)}"
        )
