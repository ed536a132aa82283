import pytest

from airlag.llm.queries import URL_RULES
from airlag.llm.url_filter import ALLOW, BLOCK, UrlModel, classify_urls, train_url_model
from tests.llm.corpus import by_id, generate_text, table

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, verdict string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # The URLs are synthetic. The model blocks any URL that matches no rule.
    expected = {
        "HTTP://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://org/fr/\nÉ://a": ("org", "/fr/\nÉ://a", "org/fr/", ALLOW),
        "http://É.example.org?/fr/": ("É.example.org", "", None, BLOCK),
        "http://example.org:80/fr/": ("example.org:80", "/fr/", None, BLOCK),
        "example.org/fr/": ("", "", None, BLOCK),
        "http://a.org/fr/"
        + "é" * 100_000: ("a.org", "/fr/" + "é" * 100_000, "org/fr/", ALLOW),
        None: ("", "", None, BLOCK),
    }
    rows = [*enumerate(expected), (0, None), (None, None), (None, None)]
    actual = classify_urls(
        table(spark, rows, PAGE_SCHEMA), URL_RULES, UrlModel((0.0,), 1.0)
    ).collect()
    assert [row[:5] for row in actual] == [
        (page_id, *expected[url]) for page_id, url in rows
    ]


def test_model_generalises_from_hosts_and_paths(spark):
    # Synthetic URLs where "casino" is blocked only in the host and "pills" only in the path.
    url_templates = {
        "{}-casino.test/{}": BLOCK,
        "{}.test/pills/{}": BLOCK,
        "{}.test/casino/{}": ALLOW,
        "pills{}.test/{}": ALLOW,
    }
    urls = [
        (f"http://{template.format(*generate_text(4 * i + j, 2).split())}", verdict)
        for i in range(80)
        for j, (template, verdict) in enumerate(url_templates.items())
    ]
    model = train_url_model(
        table(
            spark, [*urls[:200], (None, ALLOW), ("http://x", None)], LABELLED_URL_SCHEMA
        )
    )
    actual = by_id(
        classify_urls(
            table(
                spark, [(i, url) for i, (url, _) in enumerate(urls[200:])], PAGE_SCHEMA
            ),
            [],
            model,
        )
    )
    assert [actual[i].verdict for i in range(120)] == [
        verdict for _, verdict in urls[200:]
    ]


@pytest.mark.parametrize(
    "labelled, verdict",
    [([], ALLOW), ([("a://b", ALLOW)], ALLOW), ([(None, BLOCK)], BLOCK)],
)
def test_handles_empty_or_single_class_training_data(spark, labelled, verdict):
    model = train_url_model(table(spark, labelled, LABELLED_URL_SCHEMA))
    assert (
        classify_urls(table(spark, [(1, "http://c.test/")], PAGE_SCHEMA), [], model)
        .first()
        .verdict
        == verdict
    )
