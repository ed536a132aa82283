"""Test the named queries and the corpus pipeline on sample and empty tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airlag import portable_sql
from airlag.llm import queries
from airlag.llm.relational import stored
from airlag.sources.datasets import read_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import by_id, with_conflicting_columns

NATIVE_QUERIES = [queries.source_mix, queries.url_verdicts, queries.exact_copies]
NON_NATIVE_QUERIES = [
    queries.packed_documents,
    queries.archived_pages,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.simhash_groups,
    queries.document_languages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_exact_dedup_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir),
        portable_sql.load("exact_copies"),
        sample_dir,
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
        .first()[0]
        > 0.95
    )


def test_toxicity_recall_and_false_positives_on_held_out_documents(spark, sample_dir):
    predictions = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in predictions.where("held_out").collect()
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    non_toxic_docs = docs.join(
        read_table(spark, sample_dir, "labels").where("toxic = 0"),
        "doc_id",
        "left_semi",
    )
    original = non_toxic_docs.orderBy(F.desc("n_chars"), "doc_id").first()
    # Add synthetic rows: an exact duplicate, a near-duplicate, toxic text, and null values.
    texts = [
        original.text.replace(" ", "", 1),
        original.text + " end",
        "you stupid idiot, you pathetic loser",
        None,
    ]
    extra_rows = [
        (5000 + i, text, None, None, None) for i, text in enumerate(texts)
    ] + [original, (None,) * 5]
    docs = with_conflicting_columns(
        docs.union(spark.createDataFrame(extra_rows, docs.schema))
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], sample_dir), name))
    assert all(result.columns == docs.columns for result in results[:-1])
    toxicity_filtered, exact_deduped, near_deduped = map(by_id, results[1:4])
    assert (
        set(toxicity_filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > {original.doc_id}
    )
    assert [
        sorted(i for i in stage_output if i >= 5000)
        for stage_output in (toxicity_filtered, exact_deduped, near_deduped)
    ] == [
        [5000, 5001, 5003],
        [5001, 5003],
        [5003],
    ]

    mixed_rows = results[4].collect()
    pieces = results[5].collect()
    word_counts = [
        sum(len((row.text or "").split()) for row in rows)
        for rows in (mixed_rows, near_deduped.values())
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.001)
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(copy_counts) < set(near_deduped) and max(copy_counts.values()) > 1
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts
