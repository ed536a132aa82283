"""Pairwise correlations among the model features and the target."""

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.plans.features.encoding import fit_encoding, with_encoded_codes
from airlag.plans.medallion.gold_ml import read_gold_features
from airlag.schema import CALENDAR_FEATURES, LAG_FEATURES, VOLUME_FEATURES, YEAR_MONTH
from airlag.sources.workspace import materialize

log = logging.getLogger(__name__)

TARGET = "is_delayed"
# Relative tolerance for treating a column as constant, since means of equal values can differ by rounding error.
ROUNDING_TOLERANCE = 1e-12
_GOLD_VARIABLES = [
    *YEAR_MONTH,
    *CALENDAR_FEATURES,
    *VOLUME_FEATURES,
    *LAG_FEATURES,
    TARGET,
]


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of non-null columns, or null if either is constant."""
    ranges = df.agg(
        *(F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    ).first()
    # Spark treats very small variances as zero, so min-max scale each column to [0, 1] first.
    scaled_cols = {
        index: (F.col(columns[index]) - low) / (high - low)
        for index, (low, high) in enumerate(ranges)
        if low is not None and not math.isclose(low, high, rel_tol=ROUNDING_TOLERANCE)
    }
    matrix = np.full((len(columns), len(columns)), np.nan)
    if nonconstant_indices := list(scaled_cols):
        vectors_df = df.select(
            array_to_vector(F.array(*scaled_cols.values())).alias("values")
        )
        matrix[np.ix_(nonconstant_indices, nonconstant_indices)] = (
            Correlation.corr(vectors_df, "values").first()[0].toArray()
        )
    pairs = [
        (columns[i], columns[j], None if np.isnan(value) else float(value))
        for (i, j), value in np.ndenumerate(matrix)
    ]
    return df.sparkSession.createDataFrame(
        pairs, "feature_a string, feature_b string, correlation double"
    )


def correlate_features(gold_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the gold features, the target, and the encoded carrier and airport."""
    features_df = materialize(
        gold_df.select(
            "carrier", F.col("origin_airport").alias("airport"), *_GOLD_VARIABLES
        )
    )
    encoded_df = with_encoded_codes(features_df, fit_encoding(features_df))
    return compute_correlation_matrix(
        encoded_df, [*_GOLD_VARIABLES, "carrier_encoded", "airport_encoded"]
    )


def rank_by_target_correlation(correlations_df: DataFrame) -> DataFrame:
    """Sort features by correlation with the target, from most positive to most negative."""
    return (
        correlations_df.filter(
            (F.col("feature_b") == TARGET) & (F.col("feature_a") != TARGET)
        )
        .select(F.col("feature_a").alias("feature"), "correlation")
        .orderBy(F.desc("correlation"), "feature")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairwise correlations and log the features ranked by correlation with the target."""
    correlations_df = correlate_features(read_gold_features(spark, data_dir))
    log.info(
        "correlation with %s: %s",
        TARGET,
        dict(rank_by_target_correlation(correlations_df).collect()),
    )
    return correlations_df
