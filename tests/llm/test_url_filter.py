"""Tests for the URL filter rules. All URLs are synthetic."""

import re
from collections import Counter
from random import Random

from saldera.llm.queries import URL_RULES
from saldera.llm.url_filter import RULE_SCHEMA, filter_urls, build_rule_index
from saldera.session import create_small_dataframe
from tests.llm.support import collect_results, with_colliding_columns
from tests.support import rows


def run_url_filter(spark, urls, rules, *columns):
    pages_df = with_colliding_columns(
        create_small_dataframe(
            spark, [(url, "old") for url in urls], "url string, verdict string"
        )
    )
    return collect_results(
        filter_urls(pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA)),
        "url",
        *columns,
    )


def test_longest_site_rule_takes_precedence_then_longest_pattern(spark):
    expected = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://badexample.org/es/casino",
            "badexample.org",
            "/es/casino",
            "org/",
            "allow",
        ),
        ("http://example.org?next=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://a.net/b.com/de/#x", "a.net", "/b.com/de/", None, "allow"),
        ("x\n://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        (
            "http://Ż.com/de/" + "x/" * 100_000,
            "Ż.com",
            "/de/" + "x/" * 100_000,
            "com/de/",
            "block",
        ),
        ("http://my-CASINO.net", "my-casino.net", "", None, "block"),
        ("http://casinos.net/a.exe.html", "casinos.net", "/a.exe.html", None, "allow"),
        ("http://a.net/docs/v2/login", "a.net", "/docs/v2/login", None, "allow"),
        *[("http://a.net/login?to=x", "a.net", "/login", None, "block")] * 2,
        *((url, "", "", None, "allow") for url in (None, "", "com/de/casino", "://")),
    ]
    rules = [
        *URL_RULES,
        URL_RULES[0],
        ("site", None, "block"),
        ("pattern", "", "block"),
        ("pattern", "net", "perhaps"),
    ]
    assert run_url_filter(
        spark,
        [row[0] for row in expected],
        rules,
        "host",
        "path",
        "site_rule",
        "verdict",
    ) == Counter(expected)


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = Random(1)
    fragments = ["a", "b", "ab", "7", ".", "/", "/", "?", "(", "\\"]
    addresses = ["".join(rng.choices(fragments, k=9)) for _ in range(500)]
    bodies = (
        "".join(rng.choices([*fragments, "*", "^"], k=rng.randint(3, 6)))
        for _ in range(300)
    )
    patterns = [
        (rng.choice(["", "", "|", "||"]), body, rng.choice(["", "", "|"]))
        for body in bodies
    ]
    regex_by_operator = {
        "*": ".*",
        "^": "(^|$|[^a-z0-9])",
        "|": "^",
        "||": r"^([^/?]*\.)?",
        "": "",
    }
    regex_by_rule = {
        start_anchor
        + body
        + end_anchor: regex_by_operator[start_anchor]
        + "".join(regex_by_operator.get(char, re.escape(char)) for char in body)
        + "$" * len(end_anchor)
        for start_anchor, body, end_anchor in patterns
    }

    def find_longest_matching_rule(address):
        matching_rules = (
            rule for rule, regex in regex_by_rule.items() if re.search(regex, address)
        )
        return max(matching_rules, key=lambda rule: (len(rule), rule), default=None)

    urls = [f"http://{address}" for address in addresses]
    rules = [("pattern", rule, "block") for rule in regex_by_rule]
    assert run_url_filter(spark, urls, rules, "pattern_rule") == Counter(
        zip(urls, map(find_longest_matching_rule, addresses), strict=True)
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("site", "shop.com/en/1", "block"),
        ("pattern", "/en/com/ad*", "block"),
        ("pattern", "track", "block"),
    ]
    tokens_df = create_small_dataframe(
        spark,
        [(token,) for token in "com com com shop shop en".split() + [""] * 4],
        "token string",
    )
    index_rows = rows(
        build_rule_index(create_small_dataframe(spark, rules, RULE_SCHEMA), tokens_df),
        "rule",
        "token",
    )
    assert index_rows == [("/en/com/ad*", "en"), ("shop.com/en/1", "en"), ("track", "")]


def test_block_overrides_equal_length_allow_and_default_is_allow(spark):
    tied_rules = [("site", "a.net", "allow"), ("site", "A.net", "block")]
    assert run_url_filter(spark, ["http://a.net"], tied_rules, "verdict") == {
        ("http://a.net", "block"): 1
    }
    assert run_url_filter(spark, ["http://a.net"], [], "verdict") == {
        ("http://a.net", "allow"): 1
    }
