"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams shared by two texts, up to
a maximum length, and is normalised so that self-similarity is 1. The Nystrom method approximates
the full kernel matrix using a small set of landmark texts. A one-vs-rest regression is fitted
for each language, and the language with the highest output is predicted.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.arrays import is_run_start
from airlag.llm.draws import sampling_hash, bottom_k_sample
from airlag.llm.relational import deduplicate_by_id, stored
from airlag.llm.tasks import as_bytes, decode_utf8, map_batches, map_shards
from airlag.operators.ranking import top_n

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARACTERS = 1 << 18
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 4096
_SHARD_EXAMPLES = 500


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for language identification.

    Training uses at most `language_examples` texts per language and `max_examples` in total. Texts are
    sampled by hash, and the first ones become the landmarks. Each landmark is uniformly subsampled
    to at most `landmark_ngrams` n-grams to limit the broadcast size.
    """

    longest_ngram: int = 4
    landmarks: int = 384
    ridge: float = 0.01
    language_examples: int = 1000
    max_examples: int = 20_000
    landmark_ngrams: int = 8192


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[is_run_start(values)]


def ngram_hashes(text: str, max_length: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the lower-cased text's distinct n-grams of 1 to `max_length` characters."""
    text = text.lower()
    hashes = np.zeros(0, np.uint64)
    for start in range(0, len(text), _CHUNK_CHARACTERS):
        chunk = text[start : start + _CHUNK_CHARACTERS + max_length - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32) + np.uint64(1)
        chunk_hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, max_length):
            chunk_hashes.append(
                (chunk_hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER
            )
        hashes = _distinct(np.concatenate([hashes, *chunk_hashes]))
    return hashes


def _multiply_presence_vectors(
    ngram_sets: list[np.ndarray],
    vocab: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with one row per n-gram in the sorted `vocab`.

    The product is computed in blocks, using only the n-grams that occur in each block of texts.
    """
    product = np.zeros((len(ngram_sets), output_dim))
    for row_start in range(0, len(ngram_sets), _BLOCK_ROWS):
        block = ngram_sets[row_start : row_start + _BLOCK_ROWS]
        hashes, row_indices = np.concatenate(block), np.repeat(
            np.arange(len(block)), list(map(len, block))
        )
        vocab_indices = np.searchsorted(vocab, hashes, "right") - 1
        in_vocab = vocab[vocab_indices] == hashes
        vocab_indices = vocab_indices[in_vocab]
        row_indices = row_indices[in_vocab]
        is_present = np.bincount(vocab_indices, minlength=1) > 0
        present_indices = np.flatnonzero(is_present)
        col_indices = (np.cumsum(is_present) - 1)[vocab_indices]
        for col_start in range(0, len(present_indices), _BLOCK_COLUMNS):
            submatrix = get_rows(
                present_indices[col_start : col_start + _BLOCK_COLUMNS]
            )
            in_block = (col_indices >= col_start) & (
                col_indices < col_start + _BLOCK_COLUMNS
            )
            presence = np.zeros((len(block), len(submatrix)), submatrix.dtype)
            presence[row_indices[in_block], col_indices[in_block] - col_start] = 1
            product[row_start : row_start + len(block)] += presence @ submatrix
    return product / np.sqrt([max(len(hashes), 1) for hashes in ngram_sets])[:, None]


class Landmarks:
    """Bit-packed presence matrix recording which n-grams occur in each landmark."""

    def __init__(self, ngram_sets: list[np.ndarray]):
        self.ngrams = _distinct(np.concatenate(ngram_sets))
        self._norms = np.sqrt(list(map(len, ngram_sets)))
        self._bits = np.zeros(
            (len(self.ngrams), math.ceil(len(ngram_sets) / 8)), np.uint8
        )
        for i, hashes in enumerate(ngram_sets):
            self._bits[np.searchsorted(self.ngrams, hashes), i // 8] |= 128 >> i % 8

    def _presence(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self._norms)).astype(
            np.float32
        )

    def kernel(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _multiply_presence_vectors(
                ngram_sets, self.ngrams, self._presence, len(self._norms)
            )
            / self._norms
        )

    def ngram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Precompute per-n-gram weights, the text-independent factor of `kernel(ngram_sets) @ coefficients`."""
        scaled = coefficients / self._norms[:, None]
        block_starts = range(0, len(self.ngrams), _BLOCK_COLUMNS)
        return np.vstack(
            [
                self._presence(slice(start, start + _BLOCK_COLUMNS)) @ scaled
                for start in block_starts
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with one regression weight per landmark n-gram and language."""

    languages: list[str]
    longest_ngram: int
    ngrams: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: list[str]) -> np.ndarray:
        ngram_sets = [ngram_hashes(text, self.longest_ngram) for text in texts]
        product = _multiply_presence_vectors(
            ngram_sets,
            self.ngrams,
            lambda rows: self.weights[rows],
            len(self.languages),
        )
        # Round off floating-point noise from the summation order, which depends on the other texts in the batch.
        return product.round(9)


def _sample_examples(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample distinct labelled texts, numbered by `turn` in round-robin order across languages."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    deduplicated = labelled.groupBy("lang", sampling_hash("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    sampled = bottom_k_sample(deduplicated, "lang", settings.language_examples)
    sampled = top_n(
        sampled, ["place", "draw", "lang"], settings.max_examples, "turn"
    ).select("doc_id", "turn")
    return stored(
        as_bytes(docs.join(F.broadcast(sampled), "doc_id"), "lang", "turn"),
        "language-examples",
    )


def _collect_landmark_ngrams(
    examples: DataFrame, settings: LanguageSettings
) -> list[np.ndarray]:
    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        ngram_sets = (
            ngram_hashes(text, settings.longest_ngram)[: settings.landmark_ngrams]
            for text in decode_utf8(batch["text"])
        )
        return {
            "turn": batch["turn"],
            "ngrams": [ngrams.tobytes() for ngrams in ngram_sets],
        }

    landmark_examples = examples.filter(F.col("turn") <= settings.landmarks)
    rows = sorted(
        map_batches(
            landmark_examples, extract_ngrams, "turn int, ngrams binary", "text"
        ).collect()
    )
    return [np.frombuffer(row.ngrams, np.uint64) for row in rows]


def nystrom_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve (K'K + ridge L) a = K'Y in the eigenbasis of the landmark kernel matrix L, which may be singular."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-9 * eigenvalues[-1]
    basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    return basis @ np.linalg.solve(
        basis.T @ gram @ basis + ridge * np.eye(basis.shape[1]), basis.T @ moments
    )


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on the full text of documents with `doc_id`, `text` and `lang` columns.

    Rows with a null id, a null language or no letters are ignored, and duplicate texts count once.
    Returns an empty model if there are no usable examples.
    """
    examples = _sample_examples(
        deduplicate_by_id(docs.select("doc_id", "text", "lang")), settings
    )
    counts = dict(examples.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel(
            [], settings.longest_ngram, np.zeros(0, np.uint64), np.zeros((0, 0))
        )
    languages = sorted(counts)
    ngram_sets = _collect_landmark_ngrams(examples, settings)
    landmarks = Landmarks(ngram_sets)
    broadcast_landmarks = docs.sparkSession.sparkContext.broadcast(landmarks)

    def compute_normal_equations(shard: pa.Table) -> dict:
        shard = shard.sort_by("turn")
        kernel = broadcast_landmarks.value.kernel(
            [
                ngram_hashes(text, settings.longest_ngram)
                for text in decode_utf8(shard["text"])
            ]
        )
        targets = np.eye(len(languages))[
            [languages.index(lang) for lang in shard["lang"].to_pylist()]
        ]
        return {
            "shard": shard["shard"][:1],
            "sums": [(kernel.T @ np.hstack([kernel, targets])).tobytes()],
        }

    num_shards = math.ceil(sum(counts.values()) / _SHARD_EXAMPLES)
    partial_sums = sorted(
        map_shards(
            examples,
            compute_normal_equations,
            "shard int, sums binary",
            "turn",
            num_shards,
        ).collect()
    )
    gram, moments = np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
            len(ngram_sets), -1
        ),
        [len(ngram_sets)],
    )
    coefficients = nystrom_ridge(
        landmarks.kernel(ngram_sets), gram, moments, settings.ridge
    )
    return LanguageModel(
        languages,
        settings.longest_ngram,
        landmarks.ngrams,
        landmarks.ngram_weights(coefficients),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including rows with duplicate or null ids.

    The score is the highest model output, clipped to [0, 1]. Ties are broken alphabetically by language.
    Null texts and texts without letters are labelled `und` with score 0, as are all texts if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        local_model = broadcast_model.value
        texts = decode_utf8(batch["text"])
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and local_model.languages:
            outputs = local_model.outputs([texts[i] for i in valid_indices])
            predictions[valid_indices] = [
                local_model.languages[lang_index]
                for lang_index in outputs.argmax(axis=1)
            ]
            scores[valid_indices] = outputs.max(axis=1).clip(0, 1)
        return {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}

    return map_batches(
        as_bytes(docs), predict, "doc_id long, lang_pred string, score double", "text"
    )
