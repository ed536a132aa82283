"""Allow or block URLs by the longest matching rule, falling back to a logistic regression.

The features are hashed character n-grams of the host and of the path. Spark ML fits the model on a
bounded sample of labelled URLs, and its weights then become a literal in a column expression, so
that classifying a corpus is a single projection with no shuffle and no Python UDF.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.llm.draws import sampling_hash, bottom_k_sample
from airlag.llm.relational import stored, text_or_empty
from airlag.operators.projection import with_columns_once

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first `://`, excluding query and fragment; both are empty without `://`."""
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return host.alias("host"), F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path")


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` for `host` and `path`, or null. Ties prefer the longer host, then block."""
    host, path = F.col("host"), F.col("path")
    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ordered
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def hashed_ngrams(num_buckets: int) -> Column:
    """Return the distinct hash buckets of the n-grams of `host` and of `path`, including start and end markers."""

    def hash_column_ngrams(name: str, length: int) -> Column:
        grams = F.regexp_extract_all(
            F.concat(F.lit("^"), name, F.lit("$")),
            F.lit(f"(?s)(?=(.{{{length}}}))."),
            1,
        )
        return F.transform(
            grams,
            lambda gram: F.pmod(F.xxhash64(F.lit(name), gram), F.lit(num_buckets)).cast(
                "int"
            ),
        )

    return F.array_distinct(
        F.concat(
            *(
                hash_column_ngrams(name, n)
                for name in ("host", "path")
                for n in NGRAM_LENGTHS
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    weights: tuple[float, ...]
    intercept: float

    def block_probability(self) -> Column:
        """Build the probability expression over `host` and `path`. Spark parses the weights once, at planning time."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        active_buckets = hashed_ngrams(len(self.weights))
        margin = F.aggregate(
            active_buckets,
            F.lit(self.intercept),
            lambda acc, bucket: acc + F.get(weights, bucket),
        )
        return 1 / (1 + F.exp(-margin))


def train_url_model(
    labelled: DataFrame,
    num_buckets: int = 1 << 15,
    reg_param: float = 0.01,
    max_per_verdict: int = 1000,
) -> UrlModel:
    """Fit on rows of `url` and `verdict`, sampling at most `max_per_verdict` distinct URLs per verdict by hash.

    Verdicts other than allow and block, including null, are ignored. A table with only one of the two
    gives a model that always predicts it, and an empty table gives a model that always allows.
    """
    valid = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    distinct = valid.select(
        *parse_host_and_path(text_or_empty("url")), label
    ).distinct()
    sampled = bottom_k_sample(
        distinct.select("*", sampling_hash("host", "path")), "label", max_per_verdict
    )
    sampled = sampled.orderBy("place", "label").limit(2 * max_per_verdict)
    # CountVectorizer requires at least one token, so append an empty one to every row.
    tokens = F.array_append(hashed_ngrams(num_buckets).cast("array<string>"), "")
    examples = stored(sampled.select("label", tokens.alias("buckets")), "labelled-urls")

    labels = examples.agg(F.collect_set("label")).first()[0]
    if len(labels) < 2:
        return UrlModel((0.0,), math.inf if labels == [1.0] else -math.inf)
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=num_buckets + 1
    ).fit(examples)
    model = LogisticRegression(regParam=reg_param, standardization=False).fit(
        vectorizer.transform(examples)
    )
    coefficients = dict(zip(vectorizer.vocabulary, map(float, model.coefficients)))
    weights = tuple(
        round(coefficients.get(str(bucket), 0.0), 6) for bucket in range(num_buckets)
    )
    return UrlModel(weights, round(model.intercept + coefficients[""], 6))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the `url` and `verdict` of pages that match a rule, as training data for classifying the rest."""
    parsed = pages.select("url", *parse_host_and_path(text_or_empty("url")))
    labelled = with_columns_once(
        parsed, {"verdict": longest_matching_rule(rules)["verdict"]}
    )
    return labelled.filter(F.col("verdict").isNotNull()).select("url", "verdict")


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_probability` for every row.

    If no rule matches, `rule` is null and the URL is blocked when its probability exceeds `threshold`.
    A null url has an empty host and path. Duplicate rows and rows with a null id are classified like
    any other, long URLs are not truncated, and empty input gives empty output.
    """
    parsed = pages.select("page_id", *parse_host_and_path(text_or_empty("url")))
    scored = with_columns_once(
        parsed,
        {
            "fit": longest_matching_rule(rules),
            "block_probability": model.block_probability(),
        },
    )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", prediction).alias("verdict")
    return scored.select(*parsed.columns, "fit.rule", verdict, "block_probability")
