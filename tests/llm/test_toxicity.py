import random

import numpy as np
import pytest

from airlag.llm.block_max import BlockMaxIndex
from airlag.llm.terms import Vocabulary, extract_terms
from airlag.llm.toxicity import calibrate, score_toxicity, tf_idf
from tests.llm.corpus import by_id, documents, generate_text, table

# Made-up insults.
INSULTS = ["zuzzock", "yarxish", "quarzzy", "wuxtor"]


def insult_cosine(texts: list[str | None], left: int, right: int) -> float:
    """Return the TF-IDF cosine similarity over insult terms, pooling other terms into one in texts with any match."""
    insult_terms = extract_terms(" ".join(INSULTS))
    terms = [extract_terms(text or "") for text in texts]
    counts = np.array(
        [(doc_terms[:, None] == insult_terms).sum(axis=0) for doc_terms in terms]
    )
    counts = np.column_stack(
        [counts, (list(map(len, terms)) - counts.sum(axis=1)) * counts.any(axis=1)]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    weights = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    return (
        weights[left]
        @ weights[right]
        / np.linalg.norm(weights[left])
        / np.linalg.norm(weights[right])
    )


def test_block_max_search_matches_full_scan():
    rng = np.random.default_rng(0)
    idf = 1 + rng.random(12)

    def make_random_vector():
        terms = np.unique(rng.integers(0, 11, rng.integers(0, 4)))
        return tf_idf(terms, rng.integers(1, 3, len(terms)), idf)

    def cosine_similarity(left, right):
        weights, score = dict(zip(*right)), 0.0
        for term, weight in zip(*left):
            score += weight * weights.get(term, 0.0)
        return score

    vectors = [make_random_vector() for _ in range(400)]
    index = BlockMaxIndex(vectors, 12, block_size=4)
    for query in [
        (np.array([11]), np.ones(1)),
        *(make_random_vector() for _ in range(60)),
    ]:
        ranked = sorted(
            (-cosine_similarity(query, vector), vector_id)
            for vector_id, vector in enumerate(vectors)
        )
        assert (
            list(zip(*index.nearest(query, 7)))
            == [(vector_id, -score) for score, vector_id in ranked if score][:7]
        )


def test_terms_ignore_case_and_share_stems():
    vocabulary = Vocabulary(extract_terms("Éclairs").tolist())
    *term_counts, oov_count = vocabulary.count("ÉCLAIRS, éclairage; éclat! écl")[1]
    assert (sorted(term_counts), oov_count) == ([1, 2, 2, 3], 4)
    assert vocabulary.count("x " * 300_000 + "éclairs")[1].tolist() == [
        1,
        1,
        1,
        1,
        300_000,
    ]


def test_oov_terms_map_to_last_index_only_when_text_has_known_term():
    vocabulary = Vocabulary(extract_terms("one two").tolist())
    texts = ("two one", "two six one", "six ten", "")
    assert [vocabulary.count(text)[0].tolist() for text in texts] == [
        [0, 1],
        [0, 1, 2],
        [],
        [],
    ]


def test_calibration_recovers_observed_positive_rates():
    slope, intercept = calibrate(
        np.repeat([0.0, 1.0], 1000), np.repeat([1, 0, 1, 0], [100, 900, 800, 200])
    )
    assert 1 / (1 + np.exp(-np.array([intercept, slope + intercept]))) == pytest.approx(
        [0.1, 0.8], abs=0.005
    )


def test_unlabelled_texts_are_scored_by_nearest_neighbours(spark):
    rng = random.Random(0)
    texts = [
        generate_text(i, 60, "abcde")
        + (f" {' '.join(rng.sample(INSULTS, 2))}" * (i % 5 == 0))
        for i in range(300)
    ]
    texts += [
        None,
        "",
        generate_text(1, 100_000, "abcde") + " ZUZZOCK wuxtor",
        texts[0],
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 0),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    actual = by_id(
        score_toxicity(
            documents(spark, texts), table(spark, labels, "doc_id long, toxic int")
        )
    )

    assert len(actual) == len(texts)
    assert {i for i, row in actual.items() if row.score >= 0.3} == {
        *range(0, 300, 5),
        302,
        303,
    }
    assert actual[300][1:] == actual[301][1:] == (actual[1].score, [])
    assert actual[303][1:] == actual[0][1:]
    nearest = actual[205].evidence[0]
    assert (nearest.toxic, nearest.similarity) == (
        1,
        pytest.approx(insult_cosine(texts, 205, nearest.doc_id), 1e-12),
    )
    assert actual[303].evidence[0].similarity == pytest.approx(1)
    assert set(texts[nearest.doc_id].split()[-2:]) == set(texts[205].split()[-2:])


def test_distinguishes_single_insult_in_long_text_from_repeated_abuse(spark):
    toxic_texts = [
        f"{generate_text(i, 20, 'abcde')} zuzzock zuzzock zuzzock" for i in range(40)
    ]
    single_insult_texts = [
        f"{generate_text(i, 2000, 'abcde')} zuzzock" for i in range(40, 60)
    ]
    texts = (
        toxic_texts
        + single_insult_texts
        + [generate_text(i, 20, "abcde") for i in range(60, 400)]
    )
    labels_df = table(
        spark, [(i, int(i < 40)) for i in range(400) if i % 4], "doc_id long, toxic int"
    )
    actual = by_id(score_toxicity(documents(spark, texts), labels_df))
    assert {i for i, row in actual.items() if row.score >= 0.3} == set(range(40))


def test_learns_word_repeated_in_only_two_toxic_examples(spark):
    insults = {
        **dict.fromkeys(range(20), " zuzzock"),
        **dict.fromkeys((20, 21, 100), " yarxish" * 12),
    }
    # Filler words are common to both labels or rarely repeat, so none correlates with a label by chance.
    texts = [
        f"{generate_text(i % 11, 6, 'abcde')} {generate_text(i, 54)}"
        + insults.get(i, "")
        for i in range(120)
    ]
    labels_df = table(
        spark, [(i, int(i in insults)) for i in range(100)], "doc_id long, toxic int"
    )
    actual = by_id(score_toxicity(documents(spark, texts), labels_df))
    assert {i for i, row in actual.items() if row.score >= 0.3} == set(insults)


def test_scores_are_zero_without_toxic_examples(spark):
    scores_df = score_toxicity(
        documents(spark, ["a b", "c"]), table(spark, [(0, 0)], "doc_id long, toxic int")
    )
    assert sorted(scores_df.collect()) == [(0, 0.0, []), (1, 0.0, [])]
