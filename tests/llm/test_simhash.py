import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airlag.llm.simhash import (
    fingerprint,
    fingerprint_components,
    grid_masks,
    find_near_duplicates,
    popcount_point,
)
from tests.llm.corpus import by_id, documents, generate_text

ALL_BITS = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(shingles: list[str]) -> int:
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(values: list[int]) -> list[int]:
    labels = list(range(len(values)))
    for left, right in combinations(range(len(values)), 2):
        if ((values[left] ^ values[right]) & ALL_BITS).bit_count() <= 3 and labels[
            left
        ] != labels[right]:
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "text, shingles",
    [
        (" \t", []),
        ("One", ["one"]),
        ("ÉTÉ\u00a0X  b", ["ÉtÉ\u00a0x b"]),
        ("a b\nc d", ["a b c", "b c d"]),
        ("a a a a a b", ["a a a"] * 3 + ["a a b"]),
        ("a " * 70_000 + "b", ["a a a"]),
        ("a" + " " * 140_000 + "b c d", ["a b c", "b c d"]),
    ],
    ids=["blank", "one word", "not ascii", "tied votes", "repeats", "long", "long gap"],
)
def test_fingerprint_matches_reference_simhash(text, shingles):
    assert fingerprint(text.encode(), 3) == reference_simhash(shingles)


def test_any_three_bits_are_excluded_by_some_grid_mask():
    masks = grid_masks(6, 3)
    assert all(
        any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)
        for a, b, c in combinations(range(64), 3)
    )


def test_popcount_point_encodes_segment_bit_counts_in_unary(spark):
    value = F.lit(to_signed_int64(0xFF_00_81_10_7E_00_00_A2))
    assert spark.range(1).select(popcount_point(value, 8)).first()[
        0
    ] == to_signed_int64(0xFF_00_03_01_3F_00_00_07)


@pytest.mark.parametrize(
    "grid",
    [{}, {"segments": 8, "colours": 4, "cell_rows": 8}],
    ids=["default", "crowded"],
)
def test_components_match_all_pairs_reference(spark, grid):
    rng = random.Random(3)
    centres = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(60))]
    values = [
        to_signed_int64(
            rng.choice(centres[: rng.choice([3, 62])])
            ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        )
        for num_flips in rng.choices(range(1, 4), k=700)
    ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(values)), "doc_id long, fingerprint long"
    )
    actual = by_id(fingerprint_components(fingerprints_df, **grid))
    expected = reference_connected_components(values)
    assert 100 < len(set(expected)) < 600
    assert [actual[i].component_id for i in range(len(values))] == expected


def test_clusters_near_duplicates_and_empty_texts(spark):
    text = generate_text(1, 3000)
    actual = by_id(
        find_near_duplicates(
            documents(
                spark,
                [text, None, text.upper() + " more", "", generate_text(2, 3000), " "],
            )
        )
    )
    assert {i: row.component_id for i, row in actual.items()} == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
        4: 4,
        5: 1,
    }
