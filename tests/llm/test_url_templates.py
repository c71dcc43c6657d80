"""Tests for URL filtering by rule and template. The hosts and URLs are synthetic."""

import re

from tests.llm.corpus import lower_ascii, read_table_rows, with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted_rows
from tripyard.llm.queries import UNWANTED_TOPICS, URL_RULES, url_verdicts
from tripyard.llm.url_templates import Rule, filter_urls

PAGES_SCHEMA = "page_id long, url string"


def reference_verdict(page_id: int | None, url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        r
        for r in URL_RULES
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else "allow",
    )


def test_rules_match_whole_domain_labels_and_longest_match_wins(spark):
    urls = [
        *[None, "", "example.org/es/", "://", "a://ORG/", "a://org", "a://borg/"],
        *["a://org:80/", "a://É.Example.Org/es/"],
        *[
            "x?y://b.com/de/z://c.org/",
            "a://example.org/en/19#/",
            "a://example.org/en/2?q",
            "a://example.org/ES/",
        ],
        *[
            "a://notexample.org/es/",
            "a://b.com?/de/",
            "a://b.com/fr/\n/x",
            "a://deep.net" + "/a1" * 5000,
        ],
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[8])]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), ["host", "path", "rule", "shape", "label"]
    )
    verdicts_df = filter_urls(pages, URL_RULES)
    assert collect_sorted_rows(verdicts_df, *verdicts_df.columns[:5]) == sort_rows(
        reference_verdict(*row) for row in rows
    )
    assert verdicts_df.filter("host = 'deep.net'").first().template == "/a{n}" * 5000


def test_url_verdicts_follow_rules_and_templates_block_only_unwanted_sites(
    spark, folders
):
    expected = sorted(
        reference_verdict(page["page_id"], page["url"])
        for page in read_table_rows(folders["sf0.1"], "pages")
    )
    actual = collect_sorted_rows(url_verdicts(spark, folders["sf0.1"]))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    blocked_by_template = [
        row
        for row, reference in zip(actual, expected, strict=True)
        if row[4] != reference[4]
    ]
    unwanted_rows = [
        row
        for row in actual
        if row[3] is None and set(re.split("[.-]", row[1])) & set(UNWANTED_TOPICS)
    ]
    assert set(blocked_by_template) <= set(unwanted_rows) and len(
        blocked_by_template
    ) > 0.7 * len(unwanted_rows)


def test_templates_propagate_labels_to_unlabelled_pages_on_same_host(spark):
    users = ["ann", "bob", "cat", "dan", "eve", "fay", "gus", "hal", "ivy", "joe"]
    examples = [
        *(
            (f"/user/{user}/{page}", int(page == "ads"))
            for user in users
            for page in ("ads", "posts")
        ),
        *(
            (f"/{section}/{n}", 1)
            for section in ("casino", "poker", "slots")
            for n in range(5)
        ),
        *(
            (f"/{section}/{n}.html", int(n == 0))
            for section in ("news", "sport")
            for n in range(20)
        ),
        ("/once", 1),
        *((f"/unknown/{n}", None) for n in range(9)),
    ]
    expected = {
        "site.test/user/zoe/ads": ("/user/*/ads", "block"),
        "site.test/user/zoe/posts": ("/user/*/posts", "allow"),
        "site.test/poker/77": ("/{casino,...}/{n}", "block"),
        "site.test/sport/77.html": ("/{news,...}/{n}.html", "allow"),
        "site.test/once": ("/once", "allow"),
        "site.test/unknown/0123456789abcdef": ("/unknown/{id}", "allow"),
        "site.test/slots/9": ("/{casino,...}/{n}", "allow"),
        "other.test/poker/77": ("/poker/{n}", "allow"),
    }
    rows = [
        *((url, None) for url in expected),
        *(("site.test" + path, label) for path, label in examples),
    ]
    pages = create_df(
        spark,
        f"{PAGES_SCHEMA}, spam int",
        [(n, "https://" + url, spam) for n, (url, spam) in enumerate(rows)],
    )
    verdicts_df = filter_urls(
        pages, [Rule("allow", "site.test", "/slots/9")], pages["spam"] == 1
    )
    actual = collect_sorted_rows(verdicts_df, "page_id", "template", "verdict")[
        : len(expected)
    ]
    assert [row[1:] for row in actual] == list(expected.values())


def test_segments_are_generalised_at_any_depth(spark):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"x://a.test{'/down' * 40}/{name}")
            for n, name in enumerate("abcdefghij")
        ],
    )
    assert set(collect_sorted_rows(filter_urls(pages), "template")) == {
        ("/down" * 40 + "/*",)
    }


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "a.test", "/")]
    assert (
        filter_urls(create_df(spark, PAGES_SCHEMA, [(0, "x://a.test/")]), rules)
        .first()
        .verdict
        == "block"
    )
    assert filter_urls(create_df(spark, PAGES_SCHEMA, [])).count() == 0
