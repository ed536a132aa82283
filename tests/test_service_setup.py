"""Test that the prediction service builds its inputs only once."""

from functools import partial
from unittest.mock import Mock

from airlag.plans.medallion import gold_ml
from airlag.plans.models import production
from airlag.plans.models.learners import TreeSettings
from airlag.plans.serving.feature_store import read_feature_documents
from airlag.plans.serving.predict import build_service
from tests.comparison import assert_same_rows
from tests.made_up import flights, generate_seasonal_reports


def test_feature_store_and_model_share_one_gold_table(spark, tmp_path, monkeypatch):
    reports = generate_seasonal_reports(range(2024, 2025))
    flights(spark, reports).write.parquet(f"{tmp_path}/flights.parquet")
    monkeypatch.setattr(
        production,
        "train_on_gold",
        partial(production.train_on_gold, settings=TreeSettings(trees=2)),
    )
    monkeypatch.setattr(gold_ml, "gold_features", Mock(wraps=gold_ml.gold_features))
    service = build_service(spark, str(tmp_path))
    assert gold_ml.gold_features.call_count == 1
    assert sum(
        split["n_samples"] for split in service.run.details["splits"].values()
    ) == len(reports)
    assert_same_rows(service.store, read_feature_documents(spark, str(tmp_path)))
