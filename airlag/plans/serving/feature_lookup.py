"""Look up each request's model features in the feature store.

Requests are deduplicated by route and month before the lookup, and the results are then joined
back to all requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import calendar_features, period
from airlag.functions.filters import first_matching_condition
from airlag.functions.model_inputs import code_id, log_volume
from airlag.operators.asof import join_as_of
from airlag.operators.lookup import join_lookup
from airlag.plans.serving.feature_store import read_feature_documents
from airlag.plans.serving.requests import is_valid_request
from airlag.schema import (
    CALENDAR_FEATURES,
    LAG_FEATURES,
    ROUTE,
    ROUTE_MONTH,
    VOLUME_FEATURES,
)
from airlag.sources.datasets import read_table

# Defaults for routes that are missing from the feature store.
DEFAULT_FLIGHTS = 500
DEFAULT_DELAY_RATE = 0.2


def _lookup_stored_features(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the `previous`, `current` and `latest` features for each distinct requested route and month."""
    # Semi-join first, so that a small batch against a large store shuffles only the requested routes' documents.
    documents_df = join_lookup(
        store, requests.select(*ROUTE).distinct(), ROUTE, how="left_semi"
    )
    return join_as_of(
        requests.select(*ROUTE_MONTH).distinct(),
        documents_df,
        ROUTE,
        period(),
        "features",
    )


def filter_candidate_documents(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the documents `resolve_features` can select: each requested route's requested and latest months.

    This avoids sorting the other documents. It costs a scan of the store's keys, so `store` should be materialized.
    """
    requested_df = requests.groupBy(*ROUTE).agg(F.collect_set(period()).alias("_asked"))
    latest_df = store.groupBy(*ROUTE).agg(F.max(period()).alias("_newest"))
    is_candidate = F.array_contains("_asked", period()) | period().eqNullSafe(
        F.col("_newest")
    )
    return (
        join_lookup(store, requested_df.join(latest_df, ROUTE), ROUTE, how="inner")
        .filter(is_candidate)
        .select(*store.columns)
    )


def resolve_features(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the model features for each distinct route and month in `requests`, which must be valid.

    Uses the requested month's document, falling back to the route's latest document and then to defaults;
    `lookup_method` records which was used. Calendar features are always derived from the requested month.
    """
    current = F.col("current")
    latest = F.col("latest")
    resolved = F.coalesce(current, latest)
    methods = {
        "exact_match": current.isNotNull(),
        "fallback_latest": latest.isNotNull(),
        "defaults": F.lit(True),
    }
    fallback_source = F.concat(
        latest["year"].cast("string"), F.lit("/"), latest["month"].cast("string")
    )
    flights = F.coalesce(resolved["arr_flights"], F.lit(DEFAULT_FLIGHTS))
    return _lookup_stored_features(requests, store).select(
        *ROUTE_MONTH,
        first_matching_condition(methods).alias("lookup_method"),
        F.when(current.isNull(), fallback_source).alias("fallback_source"),
        *(
            feature.alias(name)
            for name, feature in calendar_features(F.col("month")).items()
        ),
        *(code_id(key_col).alias(f"{key_col}_id") for key_col in ROUTE),
        flights.alias("arr_flights"),
        F.coalesce(resolved["log_arr_flights"], log_volume(flights)).alias(
            "log_arr_flights"
        ),
        *(
            F.coalesce(resolved[name], F.lit(DEFAULT_DELAY_RATE)).alias(name)
            for name in LAG_FEATURES
        ),
    )


def resolve_features_as_of(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the latest strictly earlier features for each distinct route and month, or nulls if there are none."""
    previous = F.col("previous")
    months_behind = (
        12 * (F.col("year") - previous["year"]) + F.col("month") - previous["month"]
    )
    return _lookup_stored_features(requests, store).select(
        *ROUTE_MONTH,
        previous["year"].alias("source_year"),
        previous["month"].alias("source_month"),
        months_behind.alias("months_behind"),
        *(
            previous[name].alias(name)
            for name in ["delay_rate", "arr_flights", *LAG_FEATURES]
        ),
    )


def join_to_requests(requests: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join results back to the requests on route and month."""
    return join_lookup(requests, results_df, ROUTE_MONTH, spread_by="request_id")


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "prediction_requests")
    return requests.filter(is_valid_request()).select("request_id", *ROUTE_MONTH)


def request_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that each valid request would be scored with."""
    requests = _read_valid_requests(spark, data_dir)
    enriched_df = join_to_requests(
        requests, resolve_features(requests, read_feature_documents(spark, data_dir))
    )
    feature_cols = [*CALENDAR_FEATURES, *VOLUME_FEATURES, *LAG_FEATURES]
    return enriched_df.select(
        "request_id", *ROUTE_MONTH, "lookup_method", "fallback_source", *feature_cols
    )


def request_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's point-in-time features from before its month, for replay without data leakage."""
    requests = _read_valid_requests(spark, data_dir)
    features_df = resolve_features_as_of(
        requests, read_feature_documents(spark, data_dir)
    )
    return join_to_requests(requests, features_df).drop(*ROUTE_MONTH)
