"""Shapley feature attributions for the delay rate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.projection import with_columns_once
from airlag.operators.shapley import extract_leaves, shapley_values
from airlag.plans.models.learners import imputed_feature_array
from airlag.plans.models.rate_forecast import (
    forecast_key,
    forecast_rates,
    get_history_and_rate_run,
)
from airlag.plans.models.runs import SavedRun
from airlag.schema import FORECAST_YEAR, TOP_FEATURES


def with_contributions(features_df: DataFrame, run: SavedRun) -> DataFrame:
    """Add `contributions`, a map of feature name to Shapley value, and `base_rate`, the model's expected value.

    Together they sum to the model's output before it is clamped to [0, 1].
    """
    predictor = run.predictor
    nodes = features_df.sparkSession.read.parquet(f"{run.artifact('model')}/data")
    leaves = extract_leaves(nodes, predictor.model.treeWeights)
    contributions = shapley_values(leaves, imputed_feature_array(predictor.medians))
    # Rows are small but expensive to process, so use a fixed partition count rather than a size-based one.
    num_partitions = int(
        features_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return features_df.repartition(num_partitions).withColumns(
        {
            "base_rate": F.lit(leaves.expected_value),
            "contributions": F.map_from_arrays(
                F.lit(list(predictor.medians)), contributions
            ),
        }
    )


def with_top_features(attributions: DataFrame) -> DataFrame:
    """Add the name, signed `_contribution` and absolute `_importance` of the top three features by magnitude."""
    sortable_entries = F.transform(
        F.map_entries("contributions"),
        lambda entry: F.struct(
            -F.abs(entry["value"]),
            entry["key"].alias("name"),
            entry["value"].alias("value"),
        ),
    )
    columns = {}
    for rank, name in enumerate(TOP_FEATURES):
        feature = F.col("ranked")[rank]["name"]
        value = F.col("ranked")[rank]["value"]
        columns |= {
            name: feature,
            f"{name}_importance": F.abs(value),
            f"{name}_contribution": value,
        }
    return (
        with_columns_once(attributions, {"ranked": F.sort_array(sortable_entries)})
        .withColumns(columns)
        .drop("ranked")
    )


def forecast_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each forecast into a base rate, its top three feature contributions and the sum of the rest."""
    history, run = get_history_and_rate_run(spark, data_dir)
    attributions = with_top_features(
        with_contributions(forecast_rates(history, run, FORECAST_YEAR), run)
    )
    other_contributions = F.map_filter(
        "contributions", lambda name, _: ~name.isin(*map(F.col, TOP_FEATURES))
    )
    return attributions.select(
        *forecast_key(),
        "predicted_delay_rate",
        "base_rate",
        *(
            name + suffix
            for name in TOP_FEATURES
            for suffix in ("", "_importance", "_contribution")
        ),
        F.aggregate(
            F.map_values(other_contributions), F.lit(0.0), lambda acc, x: acc + x
        ).alias("other_contribution"),
    )
