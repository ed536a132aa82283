"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Each source's target is its weighted share of the budget, capped at `max_epochs` times its size.
2. Blocks are allocated to the highest quotients target / 1, target / 3, target / 5, ... across sources.
   Shards are filled in quotient order, so every shard has integer quotas in roughly the same proportions.
3. Each source's documents are shuffled by seed and read cyclically as consecutive blocks, starting
   at a seeded offset. Only the documents at the two ends of that range are truncated.

Uses only the DataFrame API. No step collects all sources, or all documents of a source, into one task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.coercion import null_to_zero
from airlag.llm.relational import (
    WHITE_SPACE_CHARS,
    deduplicate_by_id,
    stored,
    text_or_empty,
    unique_column_name,
)
from airlag.operators.lookup import join_lookup
from airlag.operators.running import with_row_number, with_running_totals

_QUOTIENTS_PER_ROW = 10_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `budget_share` times the corpus word count, in shards of `shard_blocks` blocks.

    The block size is `block_words` words. It is reduced if the smallest target would otherwise span
    fewer than `source_blocks` blocks, as long as the total block count stays within `fine_blocks`.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    source_blocks: int = 200
    fine_blocks: int = 1_000_000
    shard_blocks: int = 4096
    seed: int = 42

    def block_size(self, total_words: float, min_target: float) -> int:
        fine_block_size = max(
            int(min_target / self.source_blocks),
            math.ceil(total_words / self.fine_blocks),
            1,
        )
        return min(self.block_words, fine_block_size)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `documents`: `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled, including repeats) and `source`.
    `quotas`: the number of `blocks` allocated to each `source` in each `shard`.
    `spans`: the `words` sampled per `shard`, `doc_id` and `lap` (pass over the source), from zero-based `first_word`.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def cycling_weights(*weights: float) -> Column:
    """Assign the weights round-robin to sources ordered by name."""
    return F.get(
        F.array(*map(F.lit, weights)),
        ((F.col("source_rank") - 1) % len(weights)).cast("int"),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit.

    With sources ordered by when they reach their limits, the remaining budget per unit of remaining
    weight rises across the capped sources and falls afterwards, so its maximum is the final rate.
    """
    budget = settings.budget_share * sources.agg(total("source_size")).first()[0]
    sources = sources.withColumn("limit", F.col("source_size") * settings.max_epochs)
    weighted = sources.filter(F.col("weight") > 0).withColumns(
        {"everything": F.lit(0), "full_at": F.col("limit") / F.col("weight")}
    )
    cumulative = with_running_totals(
        weighted, ["everything"], ["full_at", "source_rank"], ["limit", "weight"]
    )
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_before"), "weight"
    )
    rate = (
        cumulative.agg(
            F.max((budget - F.col("limit_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(F.col("limit").cast("double"), rate * F.col("weight"))
    )


def apportion_blocks(
    sources: DataFrame, num_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate blocks to the `num_blocks` highest quotients, returning `source_rank`, `seat` and `shard`.

    `seat` is the zero-based block index within a source. Each source generates `bids` quotients
    from its `target`. Ties go to the lower `source_rank`.
    """
    max_idx = F.col("bids") - 1
    quotients = (
        sources.filter(max_idx >= 0)
        .select(
            "source_rank",
            "target",
            "bids",
            F.explode(F.sequence(F.lit(0), max_idx, F.lit(_QUOTIENTS_PER_ROW))),
        )
        .repartition("source_rank", "col")
        .withColumn(
            "seat",
            F.explode(
                F.sequence(
                    "col", F.least(F.col("col") + _QUOTIENTS_PER_ROW - 1, max_idx)
                )
            ),
        )
        .select(
            "source_rank",
            "seat",
            (F.col("target") / (2 * F.col("seat") + 1)).alias("quotient"),
        )
    )
    allocated = with_row_number(
        quotients, [], [F.desc("quotient"), "source_rank", "seat"]
    ).filter(F.col("place") <= num_blocks)
    return allocated.select(
        "source_rank",
        "seat",
        _integer_divide(F.col("place") - 1, blocks_per_shard).alias("shard"),
    )


def _select_spans(
    docs: DataFrame, allocations: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Map allocated blocks to document spans, reading each source cyclically from a seeded starting block."""
    first_block = F.pmod(
        F.xxhash64(F.lit(settings.seed), "source_key"),
        F.ceil(F.col("source_size") / block_words),
    )
    doc_offset = (
        F.col("lap") * F.col("source_size")
        + F.col("size_before")
        - first_block * block_words
    )
    low = F.greatest("begin", F.lit(0))
    high = F.least(F.col("begin") + F.col("size"), F.col("bids") * block_words)
    block_indices = F.sequence(
        _integer_divide(low, block_words), _integer_divide(high - 1, block_words)
    )
    start = F.greatest(low, F.col("seat") * block_words)
    end = F.least(high, (F.col("seat") + 1) * block_words)
    return (
        docs.filter(F.col("size") > 0)
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs))))
        .withColumn("begin", doc_offset)
        .withColumn("seat", F.explode(F.when(low < high, block_indices)))
        # Force a sort-merge join: Spark sizes the allocations from the small sources table and would broadcast them.
        .join(allocations.hint("merge"), ["source_rank", "seat"])
        .groupBy("doc_id", "lap", "shard")
        .agg(
            F.min(start - F.col("begin")).alias("first_word"),
            F.sum(end - start).alias("words"),
        )
    )


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents with `doc_id`, `text` and `source`. The result is deterministic for a given seed.

    `weight` is an expression over `source`, `source_size` and `source_rank` (one-based, in code point order).
    Sources with a null or negative weight are not sampled. A null source is treated as a separate source
    and ranks last. Null and blank texts have size 0 and are never sampled; long texts span multiple blocks.
    Rows with a null id are dropped and the rest are deduplicated by id. Empty input gives an empty plan.
    """
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    word_count = F.regexp_count(
        text_or_empty(), F.lit(f"[^{WHITE_SPACE_CHARS}]+")
    ).cast("long")
    sizes = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    sizes = stored(
        sizes.select(
            "doc_id", "source", source_key.alias("source_key"), word_count.alias("size")
        ),
        "sizes",
    )

    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_row_number(sources, [], ["source_key"]).select(
        *sources.columns, F.col("place").alias("source_rank")
    )
    sources = stored(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        "sources",
    )
    sources = _with_targets(sources, settings)

    target = F.col("target")
    num_sources, total_words, min_target = (
        sources.filter(target > 0)
        .agg(F.count("*"), total(target), F.min(target))
        .first()
    )
    # Round so that floating-point summation order does not affect the block count.
    total_words = round(total_words)
    block_words = settings.block_size(total_words, min_target or 0)
    num_blocks = round(total_words / block_words)
    # Rounding and limits shift fewer than two blocks per source, so this is an upper bound on each allocation.
    max_blocks = F.ceil(target * ((num_blocks + 2 * num_sources) / max(total_words, 1)))
    sources = sources.withColumn(
        "bids", F.least(max_blocks, _integer_divide(F.col("limit"), block_words))
    )
    allocations = apportion_blocks(sources, num_blocks, settings.shard_blocks)

    shuffled = sizes.drop("source").withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "doc_id")
    )
    doc_offsets = with_running_totals(
        shuffled, ["source_key"], ["draw", "doc_id"], ["size"]
    )
    doc_offsets = stored(
        join_lookup(doc_offsets, sources, ["source_key"], spread_by="doc_id"),
        "placed-documents",
    )
    spans = _select_spans(doc_offsets, allocations, block_words, settings)

    sampled_words = spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    documents = doc_offsets.join(sampled_words, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        null_to_zero(F.col("taken")).alias("taken"),
        "source",
    )
    quotas = (
        allocations.groupBy("shard", "source_rank")
        .agg(F.count("*").alias("blocks"))
        .join(sources, "source_rank")
    )
    return MixPlan(
        documents, quotas.select("shard", "source", "blocks"), spans, block_words
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled copy of each document, trimming partial copies to their sampled words.

    Copies keep their `doc_id`. If an `n_chars` column is present, it is recomputed for trimmed texts.
    """
    copies = plan.spans.groupBy("doc_id", "lap").agg(
        F.min("first_word").alias("first"), F.sum("words").alias("words")
    )
    copy_col = unique_column_name(docs, "copy")
    copies = copies.join(plan.documents.select("doc_id", "size"), "doc_id")
    copies = copies.select(F.struct("doc_id", "first", "words", "size").alias(copy_col))

    words = F.regexp_extract_all(
        "text", F.lit(f"[^{WHITE_SPACE_CHARS}]+[{WHITE_SPACE_CHARS}]*"), 0
    )
    trimmed = F.array_join(
        F.slice(
            words,
            (F.col(copy_col)["first"] + 1).cast("int"),
            F.col(copy_col)["words"].cast("int"),
        ),
        "",
    )
    updates = {"text": trimmed} | (
        {"n_chars": F.length(trimmed)} if "n_chars" in docs.columns else {}
    )
    is_full_copy = F.col(copy_col)["words"] == F.col(copy_col)["size"]
    mixed = deduplicate_by_id(docs).join(
        copies, F.col("doc_id") == F.col(copy_col)["doc_id"]
    )
    mixed = mixed.withColumns(
        {
            name: F.when(is_full_copy, F.col(name)).otherwise(value)
            for name, value in updates.items()
        }
    )
    return mixed.drop(copy_col)
