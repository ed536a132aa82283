"""Named queries that run the corpus operators with production settings over a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm import (
    exact_dedup,
    language,
    mixing,
    neighbours,
    packing,
    repeats,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from airlag.llm.relational import deduplicate_by_id, text_or_empty
from airlag.llm.tokens import default_tokenizer_path
from airlag.llm.url_filter import ALLOW, BLOCK, Rule
from airlag.sources.datasets import read_table
from airlag.sources.workspace import new_scratch_path

SEQUENCE_LIMITS = packing.SequenceLimits(
    tokens=1024, segments=128, loss_tokens=1024, min_cut=4
)
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 100
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# WARC records require a date, but the input pages have none.
CRAWL_DATE = "1970-01-01T00:00:00Z"


def is_held_out() -> Column:
    """Flag the 25% of documents held out from model training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece's position, token ids and checksum."""
    pieces = packing.pack_texts(docs, default_tokenizer_path(), SEQUENCE_LIMITS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's toxicity score, predicted label and nearest labelled examples."""
    scores = toxicity.score_toxicity(docs, labels.filter(~is_held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(), "score", predicted, "evidence")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with little padding."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read the records back through their indexes.

    Payload size and digest are computed from the payload for responses and read from the headers for revisits.
    """
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{archive_dir}/whole", CRAWL_DATE
    )
    report = warc.normalise_archives(
        spark, f"{archive_dir}/whole", f"{archive_dir}/seekable"
    )
    if failure := report.filter(F.col("error").isNotNull()).first():
        raise OSError(f"{failure.source}: {failure.error}")
    records = warc.fetch_records(
        warc.read_index(spark, f"{archive_dir}/seekable"), f"{archive_dir}/seekable"
    )

    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    header_digest = F.substring_index("payload_digest", ":", -1)
    return records.select(
        warc.parse_page_id("record_id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, warc.sha1_base32(F.col("payload")))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cycling_weights(*SOURCE_WEIGHTS)).documents


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity using their nearest labelled examples."""
    return classify_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, returning per-document counts and the cleaned text's hash."""
    cleaned = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 3-word shingles and its cluster, linked by Hamming distance <= 3."""
    groups = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which exact duplicate to keep, ignoring whitespace, and add the SHA-256 of each normalized text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(exact_dedup.without_blanks(text_or_empty()), 256).alias(
        "text_sha256"
    )
    return exact_dedup.find_exact_duplicates(docs).join(
        deduplicate_by_id(docs).select("doc_id", digest), "doc_id"
    )
