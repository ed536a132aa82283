"""Validate prediction requests and summarise the results per batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.filters import (
    all_of,
    all_matching_conditions,
    first_matching_condition,
)
from airlag.operators.lookup import join_lookup
from airlag.plans.medallion.silver import filter_valid_reports
from airlag.schema import ROUTE
from airlag.sources.datasets import read_table

# The valid range of request years, and the batch size above which a warning is reported.
FIRST_YEAR, LAST_YEAR = 2000, 2050
MAX_BATCH_ITEMS = 100


def _field_validation_rules() -> dict[str, Column]:
    return {
        "carrier": F.col("carrier").isNotNull(),
        "airport": F.col("airport").isNotNull(),
        "month": F.col("month").isNotNull() & F.col("month").between(1, 12),
        "year": F.col("year").isNotNull()
        & F.col("year").between(FIRST_YEAR, LAST_YEAR),
    }


def request_errors() -> Column:
    """Return the names of a request's invalid fields."""
    return all_matching_conditions(
        {name: ~is_valid for name, is_valid in _field_validation_rules().items()}
    )


def is_valid_request() -> Column:
    return all_of(_field_validation_rules().values())


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's validation errors and warnings. Warnings don't prevent scoring."""
    batch_sizes_df = (
        requests.dropna(subset=["batch_id"])
        .groupBy("batch_id")
        .agg(F.count("*").alias("batch_items"))
    )
    oversized_df = batch_sizes_df.filter(F.col("batch_items") > MAX_BATCH_ITEMS)
    warning_rules = {
        "empty_carrier": F.col("carrier") == "",
        "empty_airport": F.col("airport") == "",
        "oversized_batch": F.col("batch_items").isNotNull(),
    }
    return join_lookup(
        requests, oversized_df, ["batch_id"], spread_by="request_id"
    ).select(
        "request_id",
        is_valid_request().alias("valid"),
        request_errors().alias("errors"),
        all_matching_conditions(warning_rules).alias("warnings"),
    )


def with_strict_failure_reason(
    requests: DataFrame, known_routes_df: DataFrame
) -> DataFrame:
    """Add a failure `reason` if the request is invalid or its route is not in `known_routes_df`; null otherwise."""
    routes_df = (
        known_routes_df.select(*ROUTE).distinct().withColumn("is_known", F.lit(True))
    )
    reason = first_matching_condition(
        {"invalid": ~is_valid_request(), "no_features": F.col("is_known").isNull()}
    )
    return (
        join_lookup(requests, routes_df, ROUTE, spread_by="request_id")
        .withColumn("reason", reason)
        .drop("is_known")
    )


def summarise_batches(requests: DataFrame, known_routes_df: DataFrame) -> DataFrame:
    """Return success and failure counts per batch under strict lookup, with each failed request and its reason.

    `errors` collects a batch's failures into one array. For batches with millions of failures, drop that
    column so that it is never computed, and use the rows from `with_strict_failure_reason` instead.
    """
    reason = F.col("reason")
    failure = F.when(reason.isNotNull(), F.struct("item_index", "request_id", "reason"))
    return (
        with_strict_failure_reason(
            requests.dropna(subset=["batch_id"]), known_routes_df
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("total"),
            F.count_if(reason.isNull()).alias("successful"),
            F.count(reason).alias("failed"),
            F.count_if(reason == "invalid").alias("invalid"),
            F.count_if(reason == "no_features").alias("unresolved"),
            F.sort_array(F.collect_list(failure)).alias("errors"),
        )
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors and warnings for every prediction request."""
    return validate_requests(read_table(spark, data_dir, "prediction_requests"))


def batch_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each request batch, treating routes without stored features as errors."""
    # A route has features if and only if it has a valid report, so there is no need to build the store.
    known_routes_df = filter_valid_reports(read_table(spark, data_dir, "flights"))
    return summarise_batches(
        read_table(spark, data_dir, "prediction_requests"), known_routes_df
    )
