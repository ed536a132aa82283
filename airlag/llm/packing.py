"""Vector bin packing of token sequences using the dot-product heuristic (Panigrahy et al., 2011).

A sequence has three capacities: tokens, segments and loss tokens. It is filled greedily: each step
adds the piece that fits and whose demand vector has the largest dot product with the remaining
capacity, both normalized by the limits. This tends to pair prompt-heavy examples with answer-heavy
ones. Examples are hash-partitioned into shards, and each shard is packed independently.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.coercion import null_to_zero
from airlag.llm.copies import with_first_copy
from airlag.llm.tasks import map_shards
from airlag.llm.tokens import ID_BYTES, tokenize

PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits. If `min_cut` is set and no piece fits, one is split to fill at least that many tokens."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024
    min_cut: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous token span of an example. The first `prompt_tokens` tokens are masked from the loss."""

    example: int
    start: int
    length: int
    prompt_tokens: int

    @property
    def demands(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.prompt_tokens

    def cut_to_fit(
        self, max_tokens: int, max_loss_tokens: int
    ) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits both limits and the remainder."""
        length = min(self.length, max_tokens, self.prompt_tokens + max_loss_tokens)
        head = Piece(self.example, self.start, length, min(self.prompt_tokens, length))
        tail = Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.prompt_tokens - head.prompt_tokens,
        )
        return head, tail


def fill_sequences(
    examples: list[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack examples into sequences, first splitting any that exceed a limit. Ties go to the earliest piece."""
    pending = []
    for tail in examples:
        while tail.length:
            head, tail = tail.cut_to_fit(limits.tokens, limits.loss_tokens)
            if head.length == limits.tokens:
                yield [head]
            else:
                pending.append(head)

    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = (
        np.array([piece.demands for piece in pending], float).reshape(-1, 3).T.copy()
    )
    num_pending = len(pending)
    while num_pending:
        sequence, remaining = [], capacity.copy()
        while num_pending and remaining[0] and remaining[1]:
            # Packed pieces have their demands zeroed, so they score zero.
            scores = (remaining / capacity**2) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best_idx := feasible_scores.argmax()] > 0:
                piece, demands[:, best_idx] = pending[best_idx], 0
                num_pending -= 1
            else:
                best_idx = scores.argmax()
                piece, tail = pending[best_idx].cut_to_fit(
                    int(remaining[0]), int(remaining[2])
                )
                if not limits.min_cut or piece.length < limits.min_cut:
                    break
                pending[best_idx], demands[:, best_idx] = tail, tail.demands
            sequence.append(piece)
            remaining -= piece.demands
        yield sequence


def _pack_shard(shard: pa.Table, limits: SequenceLimits) -> dict:
    # Input order is not guaranteed; sort so that task retries are deterministic.
    shard = shard.sort_by(
        [
            (name, "ascending")
            for name in ("doc_id", "first_copy", "ids", "prompt_tokens")
        ]
    )
    doc_ids, token_ids, prompt_lengths = (
        shard[name].to_pylist() for name in ("doc_id", "ids", "prompt_tokens")
    )
    copy_counts = Counter()
    copy_numbers = []
    examples = []
    for example_idx, (doc_id, first_copy) in enumerate(
        zip(doc_ids, shard["first_copy"].to_pylist())
    ):
        copy_numbers.append(first_copy + copy_counts[doc_id, first_copy])
        copy_counts[doc_id, first_copy] += 1
        length = len(token_ids[example_idx]) // ID_BYTES
        examples.append(
            Piece(
                example_idx, 0, length, min(max(prompt_lengths[example_idx], 0), length)
            )
        )

    rows = []
    for sequence_id, sequence in enumerate(
        fill_sequences(examples, limits), shard["shard"][0].as_py() << 32
    ):
        offset = 0
        for example_idx, start, length, prompt_tokens in sequence:
            doc_fields = (
                doc_ids[example_idx],
                copy_numbers[example_idx],
                start,
                length,
                examples[example_idx].length,
            )
            piece_tokens = token_ids[example_idx][
                start * ID_BYTES : (start + length) * ID_BYTES
            ]
            rows.append(
                (*doc_fields, sequence_id, offset, length - prompt_tokens, piece_tokens)
            )
            offset += length
    column_names = [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    num_shards: int,
    first_copy_col: str | None = None,
) -> DataFrame:
    """Pack the output of `tokenize`, returning one row per piece with `PIECE_SCHEMA`.

    Every token belongs to exactly one piece, and a piece's last `loss_tokens` tokens contribute to the loss.
    Duplicate rows are all packed and numbered by `copy` within each `doc_id`; null is treated as a regular id.
    Duplicates share a shard unless `first_copy_col` names a column added by `with_first_copy`. Null or empty
    `ids` produce no pieces, null `prompt_tokens` is treated as 0, and empty input gives an empty result.
    """
    rows = examples.select(
        F.col("doc_id").cast("long"),
        (F.col(first_copy_col) if first_copy_col else F.lit(0)).alias("first_copy"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
        null_to_zero("prompt_tokens").cast("long").alias("prompt_tokens"),
    )
    shard_key = F.struct("doc_id", "first_copy")
    return map_shards(
        rows, partial(_pack_shard, limits=limits), PIECE_SCHEMA, shard_key, num_shards
    )


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    prompt: str | None = None,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack rows with `doc_id` and `text`, in shards of about `shard_bytes` of text.

    For instruction data, `prompt` names a column that is prepended to the text and masked from the loss.
    Null or empty text produces only the end-of-text token, and long texts span multiple sequences. Rows
    with a heavily duplicated id are spread across all shards. See `pack_examples`.
    """
    docs = docs.select(
        "doc_id", "text", (F.col(prompt) if prompt else F.lit("")).alias("prompt")
    )
    byte_totals = docs.agg(
        total(F.octet_length("text")), total(F.octet_length("prompt"))
    ).first()
    examples = tokenize(
        with_first_copy(docs), tokenizer_path, prompt="prompt", carried=["first_copy"]
    )
    return pack_examples(
        examples,
        limits,
        max(math.ceil(sum(byte_totals) / shard_bytes), 1),
        "first_copy",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its `ids` and per-segment `lengths` and `loss_tokens`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "ids", "length", "loss_tokens"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
            F.col("pieces.loss_tokens").alias("loss_tokens"),
        )
    )


def pad_sequences(
    sequences: DataFrame, target_length: int, pad_id: int = 0
) -> DataFrame:
    """Right-pad `ids` to `target_length` tokens and add a `padding` count. Power-of-two lengths are not padded."""
    length = (F.length("ids") / ID_BYTES).cast("int")
    padded_length = F.when(F.bit_count(length) == 1, length).otherwise(
        F.greatest(length, F.lit(target_length))
    )
    padded_ids = F.rpad(
        "ids", padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.withColumns({"ids": padded_ids, "padding": padded_length - length})
