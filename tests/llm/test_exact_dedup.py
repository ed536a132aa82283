from pyspark.sql import functions as F

from airlag.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import by_id, documents, generate_text


def test_each_dedup_stage_refines_previous_groups(spark):
    prefix = "x" * 100
    long_text = generate_text(1, 200_000)
    cases = [
        ("a b", 1, 3),
        ("a\t\nb", 1, 3),  # Kept because it has the most code points
        ("a\r\x0bb", 1, 3),  # Same length, but the smaller ID wins the tie
        ("a\u00a0b", 3, 1),  # A non-breaking space is not treated as whitespace
        ("ba", 4, 1),
        (prefix + "1", 5, 1),
        (prefix + "2", 6, 1),
        (None, 9, 3),
        ("", 9, 3),
        (" \x0c", 9, 3),
        (long_text, 10, 2),
        (long_text, 10, 2),
        (long_text[:-1] + "!", 12, 1),
    ]
    actual = by_id(
        find_exact_duplicates(documents(spark, [text for text, _, _ in cases]))
    )
    assert actual == {
        i: (i, canonical_id, group_size, canonical_id == i)
        for i, (_, canonical_id, group_size) in enumerate(cases)
    }


def test_deduplicates_skewed_group_with_custom_normalisation(spark, as_if_large):
    texts = [
        ("Same" if i % 2 else "same") if i % 3 == 2 else f"text {i}"
        for i in range(1800)
    ]
    actual = by_id(find_exact_duplicates(documents(spark, texts), normalise=F.lower))
    assert actual == {
        i: (i, 2, 600, i == 2) if i % 3 == 2 else (i, i, 1, True) for i in range(1800)
    }
