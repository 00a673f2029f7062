"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array_join

from tests.compare import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.url_filter import classify_urls, label_by_content, mine_block_rules

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
LIST_RULES_SCHEMA = "rule string, verdict string"
MINED_RULES_SCHEMA = (
    "tokens array<string>, key string, support double, confidence double"
)


@pytest.fixture(scope="module")
def judge(table, cluttered):
    def classify(urls, list_rules=(), mined_rules=()):
        pages = cluttered(
            table("page_id bigint, url string", [(None, url) for url in urls])
        )
        return classify_urls(
            pages,
            table(LIST_RULES_SCHEMA, list_rules),
            table(MINED_RULES_SCHEMA, mined_rules),
        )

    return classify


def test_parses_host_and_path_and_applies_longest_matching_list_rule(
    judge, large_input
):
    long_host = "a." * 50_000 + "net"
    cases = {
        "https://WWW.Example.COM/en/x?q=/#y": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb://c.com/": ("net", "/fr/a\nb://c.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        **dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None, "allow")),
    }
    classified = judge([*cases] * 2, queries.URL_LIST.items())
    assert_rows_equal(
        classified.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_falls_back_to_mined_rules_when_no_list_rule_matches(judge):
    list_rules = [
        ("good.org/", "allow"),
        ("tie.org/", "allow"),
        ("tie.org/", "block"),
        (None, "block"),
        ("org/", None),
    ]
    mined_rules = [
        (["host:win", "path:free"], "host:win", 0.1, 0.95),
        (["query:ref"], "query:ref", 0.1, 0.99),
    ]
    cases = {
        "http://big-win7.org/Free_stuff": ("block", 0.95),
        "http://win.org/free?ref=1": ("block", 0.99),
        "http://free.org/win": ("allow", None),
        "http://win.good.org/free": ("allow", 0.95),
        "http://tie.org/": ("block", None),
    }
    assert_rows_equal(
        judge(cases, list_rules, mined_rules).select("verdict", "confidence"),
        cases.values(),
    )


@pytest.mark.parametrize("basket_size", [4, 12])
def test_mined_rules_match_brute_force_itemset_counts(
    table, cluttered, large_input, basket_size
):
    rng, examples = random.Random(6), []
    for _ in range(1500):
        tokens = sorted(rng.sample("abcdefghij", rng.randrange(6)))
        examples.append(
            (
                tokens,
                {"a", "b"} <= {*tokens}
                or {"c", "d", "e"} <= {*tokens}
                or rng.random() < 0.2,
            )
        )
    total_counts = Counter()
    unwanted_counts = Counter()
    for tokens, unwanted in examples:
        itemsets = [
            frozenset(subset)
            for size in range(1, 6)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    confident_itemsets = [
        tokens
        for tokens in unwanted_counts
        if unwanted_counts[tokens] >= 3
        and unwanted_counts[tokens] >= 0.9 * total_counts[tokens]
    ]
    minimal_itemsets = [
        tokens
        for tokens in confident_itemsets
        if not any(other < tokens for other in confident_itemsets)
    ]
    assert {frozenset("ab"), frozenset("cde")} <= {*minimal_itemsets}

    labelled_urls = [
        ("x:///" + "/".join(tokens), unwanted) for tokens, unwanted in examples
    ] + [("x:///a/b", None)]
    mined_rules = mine_block_rules(
        cluttered(table(LABELLED_URLS_SCHEMA, labelled_urls)), basket_size=basket_size
    )
    expected = [
        (
            " ".join(f"path:{t}" for t in sorted(s)),
            unwanted_counts[s] / 1500,
            unwanted_counts[s] / total_counts[s],
        )
        for s in minimal_itemsets
    ]
    assert_rows_equal(
        mined_rules.select(array_join("tokens", " "), "support", "confidence"), expected
    )


def test_mines_rule_from_least_predictive_tokens_of_long_urls(table):
    filler = "/".join(a + b for a in "abcdef" for b in "abcdef")
    labelled_urls = [(f"x:///{filler}/free/win", True)] * 8 + [
        (f"x:///{filler}/{word}", False) for word in ("free", "win")
    ]
    labelled_urls += [("x:///free", False), ("x:///win", False)] * 20
    mined_rules = mine_block_rules(table(LABELLED_URLS_SCHEMA, labelled_urls))
    assert_rows_equal(
        mined_rules.select(array_join("tokens", " "), "support", "confidence"),
        [("path:free path:win", 0.16, 1.0)],
    )


def test_mined_rules_block_frequent_url_with_many_tokens(table, judge):
    spam_url = "http://spam.org/" + "/".join(
        f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"
    )
    mined_rules = mine_block_rules(
        table(
            LABELLED_URLS_SCHEMA,
            [(spam_url, True)] * 50 + [("http://fine.org/", False), (None, True)] * 50,
        )
    )
    assert_rows_equal(
        judge([spam_url, "http://fine.org/"], mined_rules=mined_rules.collect()).select(
            "verdict"
        ),
        [("block",), ("allow",)],
    )


def test_handles_empty_input(table, judge):
    assert mine_block_rules(table(LABELLED_URLS_SCHEMA, [])).collect() == []
    assert judge([]).collect() == []


def test_content_labels_require_whole_word_match(table):
    pages = table(
        "url string, html string",
        [("a", "<p>CASINO!"), ("b", "alphabets"), ("c", None)],
    )
    assert_rows_equal(label_by_content(pages), [("a", True), ("b", False), ("c", None)])


def test_url_filter_query_blocks_only_spam_among_unlisted_hosts(spark, medium_folder):
    unlisted = queries.url_filter(spark, medium_folder).filter("rule IS NULL").collect()
    assert unlisted and all(
        "adult" in row.host for row in unlisted if row.verdict == "block"
    )
