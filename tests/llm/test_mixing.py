from collections import Counter

import pytest

from airlag.llm.mixing import MixSettings, cycling_weights, plan_mix, apply_mix
from tests.llm.corpus import by_id, generate_text, table

SCHEMA = "doc_id long, text string, source string"
SETTINGS = MixSettings(block_words=10, source_blocks=1, shard_blocks=16)
# Sources sort by code point as B, a, c, é and null, so their weights are 5, 2, 1, 5 and 2.
SIZES = {"B": [20, 13], "a": [35] * 20, "c": [900, 7], "é": [0], None: [60] * 6}
# B is capped at three times its 33 words and é at zero; the remaining 1,901 words are split 2 : 1 : 2.
TARGETS = {"B": 99.0, "a": 760.4, "c": 380.2, "é": 0.0, None: 760.4}
TEXTS = [
    (generate_text(i, size), source)
    for source, sizes in SIZES.items()
    for i, size in enumerate(sizes)
] + [(None, "a")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, *row) for i, row in enumerate(TEXTS)]
    return table(spark, [*rows, rows[0], (None, "no id", "a")], SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cycling_weights(5, 2, 1), SETTINGS)


@pytest.fixture(scope="module")
def plan(mix):
    return by_id(mix.documents)


def reference_source_order() -> list[str | None]:
    block_counts, order = Counter(), []
    for _ in range(200):
        eligible_sources = [
            source
            for source, sizes in SIZES.items()
            if (block_counts[source] + 1) * 10 <= 3 * sum(sizes)
        ]
        order.append(
            max(
                eligible_sources,
                key=lambda source: TARGETS[source] / (2 * block_counts[source] + 1),
            )
        )
        block_counts[order[-1]] += 1
    return order


def test_caps_targets_and_redistributes_excess(plan):
    assert len(plan) == len(TEXTS)
    assert {row.source: row.target for row in plan.values()} == pytest.approx(TARGETS)
    assert {row.source: row.source_size for row in plan.values()} == {
        source: sum(SIZES[source]) for source in SIZES
    }


def test_shard_quotas_match_sainte_lague_allocation(mix):
    expected = Counter(
        (block_index // 16, source)
        for block_index, source in enumerate(reference_source_order())
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected
    assert dict(mix.spans.groupBy("shard").sum("words").collect()) == dict.fromkeys(
        range(12), 160
    ) | {12: 80}


def test_samples_documents_evenly_within_each_source(plan):
    for source, num_blocks in Counter(reference_source_order()).items():
        rows = [row for row in plan.values() if row.source == source]
        assert sum(row.taken for row in rows) == 10 * num_blocks
        epochs = 10 * num_blocks // sum(SIZES[source])
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in rows
        )


def test_mixed_word_counts_match_plan(docs, mix, plan):
    mixed_docs = apply_mix(docs, mix)
    word_counts = Counter()
    assert mixed_docs.columns == docs.columns
    for row in mixed_docs.collect():
        assert row.text in TEXTS[row.doc_id][0]
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == {i: row.taken for i, row in plan.items() if row.taken}


def test_mix_is_independent_of_partitioning(docs, plan, as_if_large):
    repartitioned_plan = by_id(
        plan_mix(docs.repartition(5), cycling_weights(5, 2, 1), SETTINGS).documents
    )
    assert {i: row.taken for i, row in repartitioned_plan.items()} == {
        i: row.taken for i, row in plan.items()
    }
