"""All URLs in this module are synthetic test data."""

import itertools
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.llm.queries import URL_RULES
from tallyfold.llm.url_filter import count_words, classify_urls, segment, strip_html
from tests.llm.support import with_clashing_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    make_df,
    session_settings,
)


def pages(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


@pytest.fixture
def lexicon(spark):
    words = "best bonus city library news road roads test lucky spin garden".split()
    return make_df(spark, "word string, count bigint", [(word, 1000) for word in words])


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(-9, 0)),
)
def test_segmentation_maximizes_likelihood(name, log_probs):
    def score(words):
        return sum(log_probs.get(word, -5 - len(word) * math.log(10)) for word in words)

    splits = (
        split
        for size in range(len(name))
        for split in itertools.combinations(range(1, len(name)), size)
    )
    best_score = max(
        score(
            [
                name[start:end]
                for start, end in itertools.pairwise([0, *split, len(name)])
            ]
        )
        for split in splits
    )
    segments = segment(name, log_probs, -5)
    assert "".join(segments) == name and score(segments) == pytest.approx(best_score)


def test_longest_matching_rule_takes_precedence(spark, lexicon):
    expected = [
        (
            "http://A.Example.COM/en/x?y=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "x://É.net/fr/http://b.com/",
            "É.net",
            "/fr/http://b.com/",
            "net/fr/",
            "block",
        ),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://" + "z" * 5000, "z" * 5000, "", None, "allow"),
        *[("example.com/en/", "", "", None, "allow"), (None, "", "", None, "allow")]
        * 2,
    ]
    input_df = with_clashing_columns(
        pages(spark, [row[0] for row in expected]), "host rule words blocked address"
    )
    classified_df = classify_urls(input_df, lexicon, URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classified_df.columns[:3] == ["url", "blocked", "address"]


def test_rule_table_lookup_matches_brute_force(spark, lexicon):
    rng = random.Random(1)

    def generate_address(num_labels, path_length):
        return ".".join(rng.choices(["a", "b", "ab", ""], k=num_labels)), "/" + "".join(
            rng.choices("q/é", k=path_length)
        )

    def classify_brute_force(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for verdict, suffix, prefix in matches
        ]
        return host, path, *max(ranked, default=(None, "allow"))[-2:]

    verdicts = rng.choices(["allow", "block"], k=300)
    rules = [
        (verdict, *generate_address(rng.randint(2, 3), rng.randint(0, 3)))
        for verdict in verdicts
    ]
    addresses = [
        generate_address(rng.randint(1, 5), rng.randint(0, 5)) for _ in range(500)
    ] + [("a." * 5000 + "b", "/q")]
    edge_case_rules = [
        ("block", "UPPER.test", None),
        ("block", None, "/"),
        (None, "a", "/"),
        ("unknown", "b", "/"),
    ]
    expected = [
        *itertools.starmap(classify_brute_force, addresses),
        ("m.upper.test", "", "upper.test", "block"),
    ]

    rules_df = make_df(
        spark, "verdict string, host string, path string", rules + edge_case_rules
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        classified_df = classify_urls(
            pages(spark, [f"x://{host}{path}" for host, path, *_ in expected]),
            lexicon,
            rules_df,
        )
        assert_rows_equal(
            classified_df.select("host", "path", "rule", "verdict"), expected
        )


def test_matches_keywords_in_hostnames_but_not_inside_other_words(spark, lexicon):
    urls = [
        f"http://{host}.test/{n}"
        for host in ("bestcasinobonus", "cityroads", "citylibrary")
        for n in range(5)
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        classified_df = (
            classify_urls(pages(spark, urls), lexicon)
            .select(F.array_join("words", " "), "verdict")
            .distinct()
        )
        expected = [
            ("best casino bonus test", "block"),
            ("city roads test", "allow"),
            ("city library test", "allow"),
        ]
        assert_rows_equal(classified_df, expected)


def test_rule_overrides_classifier(spark, lexicon):
    classified_df = classify_urls(
        pages(spark, ["x://pokercasino.com/", "x://library.net/fr/"]),
        lexicon,
        URL_RULES,
    )
    assert_rows_equal(
        classified_df.select("verdict", F.col("block_chance") > 0.5),
        [("allow", True), ("block", False)],
    )


def test_classifier_generalizes_to_unseen_hosts_and_paths(spark, lexicon):
    examples_df = make_df(
        spark,
        "url string, verdict string",
        [("x://luckyspin", "block"), ("x://citynews", "allow")],
    )
    classified_df = classify_urls(
        pages(spark, ["x://spinlucky", "x://garden/news", "x://garden"]),
        lexicon,
        examples=examples_df,
    )
    # With add-one (Laplace) smoothing, a word seen once makes its class twice as likely.
    assert_rows_equal(
        classified_df.select("url", "verdict", F.round("block_chance", 6)),
        [
            ("x://spinlucky", "block", 0.8),
            ("x://garden/news", "allow", 0.333333),
            ("x://garden", "allow", 0.0),
        ],
    )


def test_word_counts_exclude_markup(spark):
    html_df = make_df(
        spark,
        "html string",
        [("<p class=x>Für für</p><SCRIPT>a<b</script> 1 < two",), (None,)],
    )
    assert_rows_equal(
        count_words(html_df, strip_html(F.col("html"))), [("für", 2), ("two", 1)]
    )


def test_empty_tables(spark, lexicon):
    assert classify_urls(pages(spark, []), lexicon.limit(0), URL_RULES).collect() == []
