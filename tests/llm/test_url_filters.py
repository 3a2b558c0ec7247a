"""Check the token index against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re

from lendscope import storage
from lendscope.llm import url_filters
from lendscope.llm.queries import SITE_RULES
from tests.llm.corpus import (
    PAGES_SCHEMA,
    assert_columns_unchanged,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "a?b=x://com/de/",
    ),
    "HTTP://WWW.Example.ORG/es/?a#b",
    *(
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://example.org:80/es/",
        "http://example.org?/es/",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/19\n",
        "http://É.com/fr/",
        "http://a.com/de/" + "x/" * 20_000,
    ),
    *(
        "http://casino.example.com/fr/",
        "http://Casino.example.com/en/",
        "http://occasino.net/adult-education",
    ),
]


def apply_rules_brute_force(url: str | None, rules) -> tuple:
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host, lowercase_url = (
        host.encode().lower().decode(),
        (url or "").encode().lower().decode(),
    )

    def matches_rule(kind: str, rule: str) -> bool:
        if kind == "site":
            domain, slash, path_prefix = rule.partition("/")
            return f".{host}".endswith(f".{domain.lower()}") and path.startswith(
                slash + path_prefix
            )
        wildcards = {"*": ".*", "^": r"([^a-z0-9]|\A|\Z)"}
        return bool(
            re.search(
                "".join(wildcards.get(char, re.escape(char)) for char in rule),
                lowercase_url,
                re.DOTALL,
            )
        )

    matched_rules = [
        (kind, len(rule), verdict, rule)
        for kind, verdict, rule in rules
        if matches_rule(kind, rule)
    ]
    site_match, pattern_match = (
        max((entry for entry in matched_rules if entry[0] == kind), default=[None] * 4)
        for kind in ("site", "pattern")
    )
    return (
        host,
        path,
        site_match[3],
        site_match[2] or pattern_match[2] or "allow",
        pattern_match[3],
    )


def check_url_verdicts(spark, urls, rules, ignored_rules=()):
    pages = with_conflicting_columns(
        storage.create_local_df(
            spark, [(n, url, None) for n, url in enumerate(urls)], PAGES_SCHEMA
        )
    )
    rule_table = storage.create_local_df(
        spark, [*rules, *ignored_rules], "kind string, verdict string, rule string"
    )
    verdicts = url_filters.apply_url_rules(pages, rule_table)
    expected = [(n, *apply_rules_brute_force(url, rules)) for n, url in enumerate(urls)]
    assert (
        collect_sorted_rows(
            verdicts, "page_id", "host", "path", "rule", "verdict", "pattern"
        )
        == expected
    )
    return verdicts


def test_handles_edge_case_and_duplicate_urls_and_rules(spark):
    invalid_rules = [
        ("site", "block", None),
        ("site", None, "com/"),
        ("pattern", "block", ""),
        (None, "block", "com/"),
    ]
    verdicts = check_url_verdicts(
        spark,
        EDGE_CASE_URLS * 2,
        [*SITE_RULES, *SITE_RULES, *url_filters.default_patterns()],
        invalid_rules,
    )
    assert_columns_unchanged(verdicts)
    assert not re.search("Python|Arrow", get_physical_plan(verdicts))


def test_token_index_matches_brute_force_on_random_rules(spark, any_size):
    rng = random.Random(3)

    def generate_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    urls = [
        f"http://{generate_string('ab.', 5)}{rng.choice(['', '/'])}{generate_string('abB1/-+(?$', 7)}"
        for _ in range(400)
    ]
    rules = [
        (
            "site",
            rng.choice(["allow", "block"]),
            generate_string("ab.", 3) + generate_string("//abB+", 3),
        )
        for _ in range(150)
    ]
    patterns = [
        generate_string("ab1^^/*.+($\\", 4) + "b" + generate_string("^/a", 2)
        for _ in range(150)
    ]
    rules += [
        ("pattern", rng.choice(["allow", "block"]), pattern) for pattern in patterns
    ]
    check_url_verdicts(spark, urls, rules)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = storage.create_local_df(
        spark, [("org",)] * 3 + [("example",)] * 2 + [("en",), ("ads",)], "token string"
    )
    rules = [
        ("site", "block", "example.org/en/1"),
        ("pattern", "block", "^ads^*^org^"),
        ("pattern", "block", "ads*"),
    ]
    index = url_filters.index_rules(url_filters.create_rule_table(spark, rules), tokens)
    assert dict(collect_sorted_rows(index, "rule", "token")) == {
        "example.org/en/1": "en",
        "^ads^*^org^": "ads",
        "ads*": "",
    }


def test_empty_tables(spark):
    check_url_verdicts(spark, [], SITE_RULES)
    check_url_verdicts(spark, EDGE_CASE_URLS[:6], [])
