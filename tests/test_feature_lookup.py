"""Test that feature lookup sorts only the candidate documents."""

from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import clean_reports
from airlag.plans.serving.feature_lookup import (
    filter_candidate_documents,
    resolve_features,
)
from airlag.plans.serving.feature_store import to_feature_documents
from airlag.schema import ROUTE_MONTH
from airlag.sources.workspace import materialize
from tests.comparison import assert_same_rows
from tests.made_up import flights, make_df, generate_seasonal_reports


def test_requested_and_latest_documents_resolve_same_features_as_full_store(spark):
    silver_df = clean_reports(
        flights(spark, generate_seasonal_reports(range(2024, 2025)))
    )
    store_df = materialize(to_feature_documents(gold_features(silver_df)))
    request_rows = [("C1", "A2", 2024, 3)] * 2 + [
        ("C1", "A2", 2024, 12),
        ("C2", "A2", 2001, 1),
        ("C9", "A2", 2024, 3),
    ]
    requests_df = make_df(
        spark, request_rows, "carrier string, airport string, year int, month int"
    )
    candidates_df = filter_candidate_documents(store_df, requests_df)
    expected = [("C1", "A2", 2024, 3), ("C1", "A2", 2024, 12), ("C2", "A2", 2024, 12)]
    assert_same_rows(candidates_df.select(*ROUTE_MONTH), expected)
    assert_same_rows(
        resolve_features(requests_df, candidates_df),
        resolve_features(requests_df, store_df),
    )
