"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

1. Sample labelled examples, one per family of duplicates, so that a heavily duplicated text votes once.
2. Select the terms that a likelihood-ratio test associates with the toxic label. Abuse is a few
   words of a long text; over all words, the nearest examples would just be those on the same topic.
   Out-of-vocabulary words count as one extra term, which separates an isolated word from dense abuse.
3. Convert every document to a TF-IDF vector, with document frequencies counted over the whole corpus.
4. Find its exact nearest neighbours by cosine similarity, using a block-max inverted index.
5. Take a similarity-weighted vote and convert it to a probability with a logistic curve fitted to
   the examples' leave-one-out votes.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.arithmetic import row_sum, total
from airlag.llm.block_max import BlockMaxIndex, SparseVector
from airlag.llm.draws import sampling_hash, is_sample_candidate
from airlag.llm.relational import deduplicate_by_id, shuffle_partitions, stored
from airlag.llm.tasks import as_bytes, decode_utf8, map_batches
from airlag.llm.terms import Vocabulary, family, extract_terms

SCORE_SCHEMA = "doc_id long, score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"

_MASS_SCHEMA = "term long, toxic double, clean double, toxic_texts double"
# Multiples of this sum exactly in floating point, so totals don't depend on task completion order.
_MASS_STEP = 1 / 256


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for the toxicity model, which is fitted on at most `max_examples` labelled texts sampled by hash.

    Its index holds at most `max_postings` postings for at most `max_terms` terms; these three limits bound
    the broadcast size. A term must be at least `min_lift` times as common in toxic examples as in clean ones.
    """

    neighbours: int = 7
    evidence: int = 3
    min_lift: float = 5.0
    max_examples: int = 50_000
    max_terms: int = 20_000
    max_postings: int = 2_000_000


@dataclass(frozen=True)
class _Model:
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Average the labels by squared cosine similarity. The +1 keeps a few distant neighbours from deciding."""
        weights = similarities**2
        return weights @ self.labels[neighbours] / (weights.sum() + 1)


def tf_idf(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalised TF-IDF vector, using sublinear (logarithmic) term frequencies."""
    weights = (1 + np.log(counts)) * idf[terms]
    return terms, weights / math.sqrt(weights @ weights)


def _tf_idf_vectors(
    rows: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> list[SparseVector]:
    pairs = zip(rows["terms"].to_pylist(), rows["counts"].to_pylist())
    return [
        tf_idf(np.array(terms, int), np.array(counts, float), idf)
        for terms, counts in pairs
    ]


def _logistic(votes: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return (1 + np.tanh((slope * votes + intercept) / 2)) / 2


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep separable votes from giving 0 and 1."""
    num_toxic = labels.sum()
    if not num_toxic:
        return 0.0, -math.inf
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(votes, *coefficients)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id`, `toxic` and the hash `draw` for at most `limit` texts, one per duplicate family and label."""
    labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    labels = labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    labelled = texts.select("doc_id", sampling_hash("text")).join(labels, "doc_id")
    distinct = stored(
        labelled.groupBy("draw", "toxic").agg(F.min("doc_id").alias("doc_id")),
        "labelled-texts",
    )
    sampled = (
        distinct.filter(is_sample_candidate(limit, F.lit(distinct.count())))
        .orderBy("draw", "toxic")
        .limit(limit)
    )

    def assign_families(batch: pa.RecordBatch) -> dict:
        passthrough = {name: batch[name] for name in ("doc_id", "toxic", "draw")}
        return passthrough | {"family": list(map(family, decode_utf8(batch["text"])))}

    schema = "doc_id long, toxic int, draw long, family long"
    members = map_batches(
        texts.join(F.broadcast(sampled), "doc_id"), assign_families, schema, "text"
    )
    deduplicated = members.groupBy(
        F.coalesce("family", "draw").alias("family"), "toxic"
    )
    deduplicated = deduplicated.agg(
        F.min_by("doc_id", "draw").alias("doc_id"), F.min("draw").alias("draw")
    )
    return stored(deduplicated.drop("family"), "examples")


def _log_likelihood(*counts: Column) -> Column:
    return row_sum(
        F.when(count > 0, count * F.log(count / row_sum(counts))).otherwise(0.0)
        for count in counts
    )


def _term_masses(batch: pa.RecordBatch) -> dict:
    """Sum each term's log frequencies over the `toxic` and the `clean` texts, and count its `toxic_texts`."""
    terms, counts = zip(
        *(
            np.unique(extract_terms(text), return_counts=True)
            for text in decode_utf8(batch["text"])
        )
    )
    unique_terms, term_indices = np.unique(np.concatenate(terms), return_inverse=True)
    log_tf = np.round((1 + np.log(np.concatenate(counts))) / _MASS_STEP) * _MASS_STEP
    is_toxic = np.repeat(batch["toxic"].to_numpy(), list(map(len, terms)))
    weights = {
        "toxic": log_tf * is_toxic,
        "clean": log_tf * (1 - is_toxic),
        "toxic_texts": is_toxic,
    }
    return {"term": unique_terms} | {
        name: np.bincount(term_indices, values) for name, values in weights.items()
    }


def _select_terms(
    texts: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> Vocabulary:
    """Select terms by their share of each label's log frequencies, so one repeated in a few toxic texts stands out."""
    example_texts = texts.join(F.broadcast(examples), "doc_id")
    masses = map_batches(
        example_texts, _term_masses, _MASS_SCHEMA, "text", 2 << 20
    ).groupBy("term")
    masses = stored(
        masses.agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean", "toxic_texts"))
        ),
        "term-masses",
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    tested = F.col("toxic_texts") >= 2

    toxic_sum, clean_sum, num_tests = map(
        F.lit, masses.agg(total(toxic), total(clean), F.count_if(tested)).first()
    )
    alt_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        toxic_sum - toxic, clean_sum - clean
    )
    statistic = 2 * (alt_log_likelihood - _log_likelihood(toxic_sum, clean_sum))
    # Correct for multiple testing: the largest statistic among n unrelated terms is about 2 ln n.
    significant = statistic > 2 * F.log(num_tests)
    high_lift = toxic * clean_sum >= settings.min_lift * clean * toxic_sum
    best = (
        masses.filter(tested & significant & high_lift)
        .orderBy(statistic.desc(), "term")
        .limit(settings.max_terms)
    )
    return Vocabulary([row.term for row in best.collect()])


def _count_terms(
    texts: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, np.ndarray]:
    """Return every document's `terms` and `counts`, and each term's smoothed inverse document frequency."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> dict:
        terms, counts = zip(
            *map(broadcast_vocabulary.value.count, decode_utf8(batch["text"]))
        )
        return {"doc_id": batch["doc_id"], "terms": terms, "counts": counts}

    vectors = stored(
        map_batches(
            texts, count, "doc_id long, terms array<long>, counts array<long>", "text"
        ),
        "terms",
    )
    doc_freqs = np.zeros(len(vocabulary))
    for term, doc_count in (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term] = doc_count
    return vectors, 1 + np.log((1 + vectors.count()) / (1 + doc_freqs))


def _repartition_vectors(vectors: DataFrame) -> DataFrame:
    """Balance partitions by row count rather than by size, since vectors are small but expensive to query."""
    return vectors.repartition(shuffle_partitions(vectors.sparkSession), "doc_id")


def _fit(
    vectors: DataFrame, idf: np.ndarray, examples: DataFrame, settings: ToxicitySettings
) -> _Model:
    postings = F.sum(F.size("terms")).over(Window.orderBy("draw", "toxic"))
    sample = (
        vectors.join(F.broadcast(examples), "doc_id")
        .orderBy("draw", "toxic")
        .limit(settings.max_examples)
    )
    indexed = stored(
        sample.withColumn("postings", postings).filter(
            F.col("postings") <= settings.max_postings
        ),
        "index",
    )
    # Examples that begin with the same terms share blocks, which keeps the block-max bounds tight.
    rows = (
        indexed.orderBy("terms", "draw", "toxic").limit(settings.max_examples).toArrow()
    )
    index = BlockMaxIndex(_tf_idf_vectors(rows, idf), len(idf))
    model = _Model(idf, index, rows["doc_id"].to_numpy(), rows["toxic"].to_numpy())
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def leave_one_out_votes(batch: pa.RecordBatch) -> dict:
        local_model, votes = broadcast_model.value, []
        for doc_id, vector in zip(
            batch["doc_id"].to_pylist(), _tf_idf_vectors(batch, local_model.idf)
        ):
            neighbours, similarities = local_model.index.nearest(
                vector, settings.neighbours + 1
            )
            other_indices = np.flatnonzero(local_model.doc_ids[neighbours] != doc_id)[
                : settings.neighbours
            ]
            votes.append(
                local_model.vote(neighbours[other_indices], similarities[other_indices])
            )
        return {"vote": votes, "toxic": batch["toxic"]}

    votes = map_batches(
        _repartition_vectors(indexed), leave_one_out_votes, "vote double, toxic int"
    ).toArrow()
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return replace(
        model, curve=calibrate(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score each document's full text from 0 to 1, training on `labels` (`doc_id`, `toxic`). See `SCORE_SCHEMA`.

    A score depends only on the text. A null or empty text, like any without a vocabulary term, has no
    evidence and gets the base rate of such examples. Without toxic examples all scores are 0. Null
    labels are ignored, and conflicting labels resolve to toxic. Similarity ties are broken deterministically.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input gives empty output.
    """
    texts = as_bytes(deduplicate_by_id(docs.select("doc_id", "text")))
    examples = _sample_examples(texts, labels, settings.max_examples)
    vectors, idf = _count_terms(texts, _select_terms(texts, examples, settings))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _fit(vectors, idf, examples, settings)
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        model = broadcast_model.value
        votes = []
        evidence = []
        for vector in _tf_idf_vectors(batch, model.idf):
            neighbours, similarities = model.index.nearest(vector, settings.neighbours)
            votes.append(model.vote(neighbours, similarities))
            top_neighbours = neighbours[: settings.evidence]
            evidence.append(
                list(
                    zip(
                        model.doc_ids[top_neighbours],
                        similarities,
                        model.labels[top_neighbours],
                    )
                )
            )
        return {
            "doc_id": batch["doc_id"],
            "score": _logistic(np.array(votes), *model.curve),
            "evidence": evidence,
        }

    return map_batches(_repartition_vectors(vectors), score_batch, SCORE_SCHEMA)
