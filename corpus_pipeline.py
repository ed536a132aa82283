"""Filter, deduplicate, mix and pack raw documents into training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages but
the last preserve the columns of `docs`, including extra ones. Null text is treated as empty, and
empty input produces empty output. Up to source mixing, rows with a null `doc_id` are dropped and the
rest are deduplicated by `doc_id`. Mixing then upsamples documents under their original ID, and
packing includes every copy.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.exact_dedup import find_exact_duplicates
from airlag.llm.mixing import cycling_weights, plan_mix, apply_mix
from airlag.llm.queries import SOURCE_WEIGHTS, pack_documents, classify_toxicity
from airlag.llm.relational import deduplicate_by_id, stored, anti_join_by_id
from airlag.llm.simhash import find_near_duplicates
from airlag.session import build_session
from airlag.sources.datasets import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours."""
    predictions = classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return anti_join_by_id(
        deduplicate_by_id(docs), predictions.filter(F.col("predicted") == 1)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest ID."""
    return anti_join_by_id(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter(~F.col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ID in each connected component."""
    components = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return anti_join_by_id(
        deduplicate_by_id(docs),
        components.filter(F.col("doc_id") != F.col("component_id")),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return apply_mix(docs, plan_mix(docs, cycling_weights(*SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 1,024 tokens and return one row per piece, with its token IDs."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
