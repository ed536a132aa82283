import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlag.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_texts,
    pad_sequences,
)
from airlag.llm.tokens import Encoder, default_tokenizer_path
from airlag.sources.datasets import read_table
from tests.llm.corpus import generate_text, table


def build_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def decode_token_ids(token_bytes: bytes) -> list[int]:
    return np.frombuffer(token_bytes, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = build_reference_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x00\x1c\x85\xa0\xad\u2003é漢😀٣²'.-_1aZ",
        "  ",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    for text in [*texts, "a" * 5000, " " * 5000 + "b", generate_text(1, 2000)]:
        assert (
            decode_token_ids(encoder.encode(text))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_dot_product_heuristic_pairs_answer_heavy_with_prompt_heavy_examples():
    answer_heavy, prompt_heavy = (50, 10), (50, 40)
    examples = [
        Piece(i, 0, *token_counts)
        for i, token_counts in enumerate([prompt_heavy] * 2 + [answer_heavy] * 2)
    ]
    sequences = fill_sequences(
        examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [[piece.example for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


@pytest.mark.parametrize("min_cut", [None, 1, 5])
def test_respects_sequence_limits_and_packs_each_token_once(min_cut):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=40, min_cut=min_cut)
    lengths = rng.choices([0, 1, 2, 9, 30, 41, 64, 65, 200], k=300)
    examples = [
        Piece(i, 0, length, rng.randint(0, length)) for i, length in enumerate(lengths)
    ]
    sequences = list(fill_sequences(examples, limits))
    assert all(
        (np.sum([piece.demands for piece in sequence], axis=0) <= (64, 3, 40)).all()
        for sequence in sequences
    )

    def expand_to_tokens(pieces):
        return sorted(
            (p.example, p.start + i, i < p.prompt_tokens)
            for p in pieces
            for i in range(p.length)
        )

    packed_pieces = [piece for sequence in sequences for piece in sequence]
    assert expand_to_tokens(packed_pieces) == expand_to_tokens(examples)
    if min_cut is None:
        assert {example for example in examples if 0 < example.length <= 40} <= set(
            packed_pieces
        )


def test_documents_can_be_reconstructed_from_packed_pieces(spark):
    rows = [(i, generate_text(i, 3 * i % 70)) for i in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(0, 20_000)),
        (None, "no id"),
        rows[5],
    ]
    docs = table(spark, rows, "doc_id long, text string")
    packed = pack_texts(
        docs,
        default_tokenizer_path(),
        SequenceLimits(128, 16, 128, min_cut=2),
        shard_bytes=60_000,
    )
    pieces = packed.collect()
    tokenizer = build_reference_tokenizer(default_tokenizer_path())

    reconstructed = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id, piece.copy])
        reconstructed[piece.doc_id, piece.copy] += decode_token_ids(piece.ids)
    expected = {
        (i, 0): tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for i, text in rows
    }
    assert reconstructed == expected | {(5, 1): expected[5, 0]}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(expected[piece.doc_id, 0]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 128 and sum(
        sequence_lengths.values()
    ) > 0.99 * 128 * len(sequence_lengths)

    repartitioned_result = pack_texts(
        docs.repartition(3),
        default_tokenizer_path(),
        SequenceLimits(128, 16, 128, min_cut=2),
        shard_bytes=60_000,
    )
    assert set(repartitioned_result.collect()) == set(pieces)


def test_excludes_prompt_tokens_from_loss(spark):
    # Synthetic prompt-response pairs.
    rows = [(1, "one two three", " four"), (2, None, "five six"), (3, "seven", None)]
    qa_pairs = table(spark, rows, "doc_id long, question string, text string")
    pieces = pack_texts(
        qa_pairs, default_tokenizer_path(), SequenceLimits(16, 4, 8), prompt="question"
    )
    (sequence,) = assemble_sequences(pieces).collect()
    assert (sequence.lengths, sequence.loss_tokens) == ([5, 3, 2], [2, 3, 1])
    assert (
        build_reference_tokenizer(default_tokenizer_path()).decode(
            decode_token_ids(sequence.ids)
        )
        == "one two three four!five six!seven!"
    )


def test_distributes_skewed_and_null_ids_across_shards(spark):
    rows = (
        [(7, generate_text(0, 20))] * 200
        + [(None, generate_text(i % 50, 20)) for i in range(100)]
        + [(7, None)]
    )
    rows += [(i // 2, generate_text(i, 20)) for i in range(100, 200)]
    docs = table(spark, rows, "doc_id long, text string")
    pieces = pack_texts(
        docs, default_tokenizer_path(), SequenceLimits(256, 16, 256), shard_bytes=8000
    ).collect()
    tokenizer = build_reference_tokenizer(default_tokenizer_path())
    copy_indices_by_id = defaultdict(list)
    for piece in pieces:
        copy_indices_by_id[piece.doc_id].append(piece.copy)
    reconstructed = [
        (piece.doc_id, tokenizer.decode(decode_token_ids(piece.ids)[:-1]) or None)
        for piece in pieces
    ]
    assert sorted(reconstructed, key=str) == sorted(rows, key=str)
    assert all(
        sorted(indices) == list(range(len(indices)))
        for indices in copy_indices_by_id.values()
    )
    assert (
        np.bincount(
            [piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7]
        ).max()
        < 70
    )

    repartitioned_result = pack_texts(
        docs.repartition(3),
        default_tokenizer_path(),
        SequenceLimits(256, 16, 256),
        shard_bytes=8000,
    )
    assert set(repartitioned_result.collect()) == set(pieces)


def test_packing_sample_conversations_reaches_each_sequence_limit(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    questions = turns.select(
        "conv_id", (F.col("turn") + 1).alias("turn"), F.col("text").alias("question")
    )
    answers = turns.filter(F.col("role") == "assistant").join(
        questions, ["conv_id", "turn"]
    )
    qa_pairs = answers.withColumnRenamed("conv_id", "doc_id")
    pieces = pack_texts(
        qa_pairs,
        default_tokenizer_path(),
        SequenceLimits(1024, 4, 850, min_cut=8),
        prompt="question",
    )
    sequences = assemble_sequences(pieces).collect()
    used_capacity = np.array(
        [
            (sum(row.lengths), len(row.lengths), sum(row.loss_tokens))
            for row in sequences
        ]
    )
    assert used_capacity.max(axis=0).tolist() == [1024, 4, 850]
    assert len(sequences) <= 1.15 * (used_capacity.sum(axis=0) / (1024, 4, 850)).max()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    sequences = table(
        spark,
        [(np.arange(length, dtype="<u4").tobytes(),) for length in (3, 4, 6, 7)],
        "ids binary",
    )
    assert [
        (decode_token_ids(row.ids), row.padding)
        for row in pad_sequences(sequences, 6, pad_id=50256).collect()
    ] == [
        ([0, 1, 2, 50256, 50256, 50256], 3),
        ([0, 1, 2, 3], 0),
        ([0, 1, 2, 3, 4, 5], 0),
        ([0, 1, 2, 3, 4, 5, 6], 0),
    ]
