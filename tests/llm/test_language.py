import numpy as np
import pytest

from airlag.llm.language import (
    Landmarks,
    LanguageSettings,
    identify_languages,
    nystrom_ridge,
    ngram_hashes,
    train_language_model,
)
from tests.llm.corpus import generate_text, table

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "cc": "abcαβγ漢字"}
SCHEMA = "doc_id long, text string, lang string"


def ngrams(text: str) -> set[str]:
    return {
        text[pos : pos + n].lower()
        for n in (1, 2, 3)
        for pos in range(len(text) - n + 1)
    }


def test_kernel_matches_ngram_cosine_similarity():
    texts = [
        "Abab",
        "ba",
        "😀\0a",
        generate_text(0, 3000, "abcdefghijklmnopqrstuvwxyz"),
        "ab" * 2**17 + "c",
    ]
    features = [ngram_hashes(text, 3) for text in texts]
    ngram_sets = list(map(ngrams, texts))
    expected = [
        [len(left & right) / (len(left) * len(right)) ** 0.5 for right in ngram_sets]
        for left in ngram_sets
    ]
    assert Landmarks(features).kernel(features) == pytest.approx(np.array(expected))


def test_nystrom_matches_exact_kernel_ridge_when_all_texts_are_landmarks():
    features = [ngram_hashes(generate_text(i % 11, 10), 3) for i in range(12)]
    kernel = Landmarks(features).kernel(features)
    targets = np.eye(3)[np.arange(12) % 3]
    coefficients = nystrom_ridge(kernel, kernel.T @ kernel, kernel.T @ targets, 0.1)
    assert kernel @ coefficients == pytest.approx(
        kernel @ np.linalg.solve(kernel + 0.1 * np.eye(12), targets)
    )


def test_classifies_held_out_texts_and_marks_non_alphabetic_texts_undetermined(spark):
    languages = list(ALPHABETS) * 60
    rows = [
        (i, generate_text(i, 5 + i % 40, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    invalid_rows = [
        (500, None, "xx"),
        (501, "12", "yy"),
        (502, "abc", None),
        (None, "abc", "zz"),
        rows[0],
    ]
    model = train_language_model(
        table(spark, rows[:120] + invalid_rows, SCHEMA), LanguageSettings(landmarks=30)
    )
    assert model.languages == list(ALPHABETS)

    test_rows = [
        *rows[120:],
        rows[120],
        (None, "ijk kij", "bb"),
        (1, "0 " * 300_000 + generate_text(1, 50, "αβγ漢字"), "cc"),
    ]
    test_rows += [(2, None, "und"), (3, "", "und"), (4, "12 ½ _!", "und")]
    predictions = identify_languages(table(spark, test_rows, SCHEMA), model).collect()
    assert [row[:2] for row in predictions] == [
        (doc_id, lang) for doc_id, _, lang in test_rows
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
