import re

import pytest
from pyspark.sql.functions import col

from sensorlake.llm.queries import URL_RULES, url_verdicts
from sensorlake.llm.url_filter import TreeSettings, classify_urls
from tests.llm.support import PAGES_SCHEMA, create_df, read_stored_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def run_url_filter(spark, labelled_urls: list[tuple], rules=(), **settings):
    """Classify synthetic ``(url, label)`` pairs, storing each label in the page's ``html`` column."""
    pages_df = create_df(
        spark,
        [(n, url, label) for n, (url, label) in enumerate(labelled_urls)],
        PAGES_SCHEMA,
    )
    return classify_urls(
        pages_df, rules, col("html") == "bad", TreeSettings(**settings)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/X?q=/1": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.example.org?x=/es/": ("b.example.org", "", None, "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://ÄB.example.com/DE/\n": ("Äb.example.com", "/DE/\n", None, "allow"),
        "/go?to=http://example.com/fr/://x": (
            "example.com",
            "/fr/://x",
            "com/fr/",
            "allow",
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, [(url, None) for url in cases], URL_RULES)
    assert_same_rows(
        collect_rows(result_df, "host", "path", "rule", "verdict"), cases.values()
    )


def test_templates_generalise_and_aggregate_labels_per_host(spark):
    base_url = "http://a.example"
    slugs = generate_text(30, 1).split()
    labelled_urls = [
        *(
            (f"{base_url}/news/{n}.html", "bad" if n == 0 else "good")
            for n in range(20)
        ),
        *((f"{base_url}/tag/{slug}", "bad") for slug in slugs),
        *((f"{base_url}/tag/science", "good") for _ in range(6)),
        *(
            (f"{base_url}/{segment}/{n}", "bad" if n < 2 else None)
            for segment in ("cart", "login")
            for n in range(5)
        ),
        *((f"{base_url}/about/{n}", None) for n in range(5)),
        ("http://c.example/tag/once", "bad"),
    ]
    expected = {
        f"{base_url}/news/777.html": ("/news/{n}.html", "allow"),
        f"{base_url}/tag/unseen": ("/tag/*", "block"),
        f"{base_url}/tag/science": ("/tag/science", "allow"),
        f"{base_url}/cart/99": ("/tag/*", "block"),
        f"{base_url}/about/99": ("/about/{n}", "allow"),
        "http://b.example/tag/unseen": ("/*/*", "allow"),
        "http://c.example/tag/unseen": ("/*/*", "allow"),
    }
    result_df = run_url_filter(
        spark, [*((url, None) for url in expected), *labelled_urls]
    )
    verdicts = [
        row[1:]
        for row in sorted(collect_rows(result_df, "page_id", "template", "verdict"))
    ]
    assert dict(zip(expected, verdicts)) == expected
    assert len(verdicts) == len(expected) + len(labelled_urls)


def test_significantly_different_branches_are_not_merged(spark):
    bad_counts = {"spam": 100, "junk": 98, "mixed": 60}
    urls = [
        (f"http://a.example/{path}", "bad" if n < num_bad else "good")
        for path, num_bad in bad_counts.items()
        for n in range(100)
    ]
    assert set(
        collect_rows(run_url_filter(spark, urls), "path", "template", "verdict")
    ) == {
        ("/spam", "/spam", "block"),
        ("/junk", "/spam", "block"),
        ("/mixed", "/mixed", "allow"),
    }


@pytest.mark.parametrize("depth", [8, 3000])
def test_distinguishes_branches_at_any_path_depth(spark, depth):
    path_prefix = "/deep" * depth
    labels = {"junk": "bad", "news": "good"}
    urls = [
        (f"http://a.example{path_prefix}/{segment}/{n}", label)
        for segment, label in labels.items()
        for n in range(10)
    ]
    urls += [(f"http://a.example{path_prefix}", "good")]
    urls += [
        (f"http://b.example{f'/{slug}' * depth}/junk", "bad")
        for slug in generate_text(6, 1).split()
    ]
    assert set(collect_rows(run_url_filter(spark, urls), "template", "verdict")) == {
        (path_prefix + "/junk/{n}", "block"),
        (path_prefix + "/news/{n}", "allow"),
        (path_prefix, "allow"),
        ("/*" * depth + "/junk", "block"),
    }


@pytest.mark.parametrize(
    "rows",
    [
        [(None, None, None), *[(1, "http://a.example/" + "deep/" * 20_000, "bad")] * 3],
        [],
    ],
    ids=["odd", "empty"],
)
def test_classifies_every_edge_case_row(spark, rows):
    result_df = classify_urls(
        create_df(spark, rows, PAGES_SCHEMA), [], col("html") == "bad"
    )
    assert_same_rows(
        collect_rows(result_df, "page_id", "verdict"),
        [(i, "block" if i else "allow") for i, *_ in rows],
    )


def test_sample_data_verdicts_match_url_rules(spark, sample_dir):
    results_by_id = {
        page_id: values
        for page_id, *values in collect_rows(url_verdicts(spark, sample_dir))
    }
    for page_id, url in read_stored_rows(sample_dir, "pages", "page_id", "url"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        *match_fields, verdict, _, purity = results_by_id.pop(page_id)
        assert match_fields == [host.lower(), path, rule and rule.name]
        assert verdict == (
            rule.verdict if rule else "block" if purity >= 0.8 else "allow"
        )
    assert not results_by_id
