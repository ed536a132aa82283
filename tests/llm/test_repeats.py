import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlag.llm.arrays import flatten_to_bytes
from airlag.llm.repeats import covering_groups, remove_repeats, repeat_groups
from airlag.llm.segments import segment_text
from airlag.llm.suffix_array import find_maximal_repeats
from tests.llm.corpus import by_id, documents, generate_text


def occurrences(texts: list[bytes], substring: bytes) -> list[tuple[int, int]]:
    return [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text))
        if text.startswith(substring, pos)
    ]


def reference_repeat_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                mask[pos : pos + window] = True
    return masks


def make_edge_case_texts(window: int) -> list[str | None]:
    rng = random.Random(0)
    passage = generate_text(0, window)
    window_sized_text = generate_text(1, window)[:window]
    short_text = generate_text(2, window)[: window - 1]
    return [
        *(
            generate_text(10 + i, i) + passage + generate_text(50 + i, 30 - i)
            for i in range(30)
        ),
        *(
            passage[:pos] + "é" + passage[pos:]
            for pos in rng.sample(range(len(passage)), 10)
        ),
        *(
            f"<{window_sized_text}>",
            f"[{window_sized_text}]",
            f"<{short_text}>",
            f"[{short_text}]",
            window_sized_text + window_sized_text,
        ),
        *(
            generate_text(3, window),
            generate_text(3, window)[: window // 2],
            generate_text(3, window)[window // 2 :][: window - 1],
        ),
        *(
            "z" * window,
            "y" * (window + 1),
            "é" + "xw" * 3 * window + "!",
            "vvu" * window + "t" + "vvu" * window,
        ),
        *(None, ""),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12).map(str.encode), max_size=4), st.integers(1, 4)
)
def test_maximal_repeats_match_brute_force(texts, min_length):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.binary()))
    substrings = {
        text[i:j]
        for text in texts
        for i in range(len(text))
        for j in range(i + min_length, len(text) + 1)
    }
    expected = []
    for substring in substrings:
        positions = occurrences(texts, substring)
        left_contexts = {texts[i][pos - 1 : pos] or i for i, pos in positions}
        right_contexts = {
            texts[i][pos + len(substring) :][:1] or i for i, pos in positions
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.append(
                (len(substring), [offsets[i] + pos for i, pos in positions])
            )
    actual = [
        (length, sorted(starts))
        for length, starts in find_maximal_repeats(data, offsets, min_length)
    ]
    assert sorted(actual) == sorted(expected)


def test_long_text_segments_cover_each_window_once_with_content_defined_keys():
    text = (generate_text(0, 60_000) + "ab" * 100_000).encode()
    keys, starts, _, strides, copy_counts = segment_text(text, 400).T
    assert np.array_equal(
        starts + strides * copy_counts, [*starts[1:], len(text) - 399]
    )
    assert len(starts) < len(text) / 150
    for pos in [*range(0, len(text) - 399, 997), 2**17 - 1, 2**17]:
        assert (
            segment_text(text[pos : pos + 400], 400)[0, 0]
            == keys[np.searchsorted(starts, pos, "right") - 1]
        )


@pytest.mark.parametrize(
    "window, key_variants", [(400, 4096), (40, 2)], ids=["default", "crowded keys"]
)
def test_remove_repeats_matches_brute_force(spark, window, key_variants):
    texts = make_edge_case_texts(window)
    actual = by_id(remove_repeats(documents(spark, texts), window, key_variants))
    encoded = [(text or "").encode() for text in texts]
    assert len(actual) == len(texts)
    for i, (text, mask) in enumerate(
        zip(encoded, reference_repeat_masks(encoded, window))
    ):
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), mask.item)
            if is_repeated
        ]
        assert actual[i].removed == [(run[0], run[-1] + 1) for run in runs]
        assert actual[i].kept == np.frombuffer(text, np.uint8)[~mask].tobytes()


def test_repeat_spanning_multiple_segments_forms_one_maximal_group(spark):
    long_passage = generate_text(0, 2000)
    short_passage = generate_text(1, 700)
    intra_doc_passage = generate_text(2, 300)
    prefix = long_passage[:1500]
    texts = [
        f"A{long_passage}B{short_passage}C",
        f"DD{long_passage}E{short_passage}F",
        f"G{prefix}H",
        f"I{intra_doc_passage}J{intra_doc_passage}K",
        generate_text(3, 500),
        None,
    ]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, texts)).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    assert len(groups) == 4
    assert {length: sorted(positions) for (_, length), positions in groups.items()} == {
        len(long_passage): [(0, 1), (1, 2)],
        len(prefix): [(0, 1), (1, 2), (2, 1)],
        len(short_passage): [(0, len(long_passage) + 2), (1, len(long_passage) + 3)],
        len(intra_doc_passage): [(3, 1), (3, len(intra_doc_passage) + 2)],
    }


@pytest.mark.parametrize("listing", [covering_groups, repeat_groups])
def test_groups_are_maximal_and_include_all_occurrences(spark, listing):
    texts = make_edge_case_texts(24)
    groups = defaultdict(list)
    for row in listing(documents(spark, texts), 24).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    encoded = [(text or "").encode() for text in texts]
    assert max(map(len, groups.values())) >= 30
    for (_, length), positions in groups.items():
        doc_id, start = positions[0]
        assert len(positions) > 1 and sorted(positions) == occurrences(
            encoded, encoded[doc_id][start : start + length]
        )
        assert len({encoded[i][pos - 1 : pos] or i for i, pos in positions}) > 1
        assert len({encoded[i][pos + length :][:1] or i for i, pos in positions}) > 1
    assert len(
        {(length, min(positions)) for (_, length), positions in groups.items()}
    ) == len(groups)

    masks = [np.zeros(len(text), bool) for text in encoded]
    for (_, length), positions in groups.items():
        for doc_id, start in positions:
            masks[doc_id][start : start + length] = True
    assert all(map(np.array_equal, masks, reference_repeat_masks(encoded, 24)))


def test_finds_all_maximal_repeats_even_when_their_substrings_are_more_frequent(spark):
    rng = random.Random(0)
    passage = generate_text(0, 16)
    texts = [
        passage,
        f"<{passage}>",
        passage[:60],
        passage[20:],
        "z" * 20,
        "é" * 9,
        None,
        "",
    ]
    texts += [passage[:pos] + "#" + passage[pos:] for pos in (10, 30, 45, 70)]
    texts += ["".join(rng.choices("xy", k=50)) for _ in range(4)]
    encoded = [(text or "").encode() for text in texts]
    expected = []
    for substring in {
        text[i:j]
        for text in encoded
        for i in range(len(text))
        for j in range(i + 8, len(text) + 1)
    }:
        positions = occurrences(encoded, substring)
        left_contexts = {encoded[i][pos - 1 : pos] or i for i, pos in positions}
        right_contexts = {
            encoded[i][pos + len(substring) :][:1] or i for i, pos in positions
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected += [
                (hashlib.sha256(substring).hexdigest(), len(substring), *position)
                for position in positions
            ]
    assert sorted(repeat_groups(documents(spark, texts), 8).collect()) == sorted(
        expected
    )


def test_texts_without_repeats_have_no_groups(spark):
    assert (
        repeat_groups(documents(spark, [generate_text(0, 500), None, ""])).collect()
        == []
    )
