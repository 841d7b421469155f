"""Column expressions against hand-worked cases. The broken JSON is made up for the tests."""

from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storytide.functions.instants import (
    from_epoch_seconds,
    utc_date,
    utc_hour,
    utc_weekday,
)
from storytide.functions.json_values import (
    parse_integer_array,
    is_valid_json,
    to_integer,
)
from storytide.functions.links import canonicalise_url, extract_domain
from storytide.functions.text import (
    DEFAULT_STOPWORDS,
    is_keyword,
    normalise_title,
    split_words,
    split_adjacent_words,
)
from storytide.rules import TrendRules
from storytide.session import create_local_dataframe
from tests.support import override_spark_conf


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    results = df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
    return dict(zip(inputs, results, strict=True))


def test_extract_domain(spark):
    cases = {
        "https://example.com/article": "example.com",
        "https://www.example.com/article": "example.com",
        "http://example.com:8080/a": "example.com",
        "example.com/a": "example.com",
        "https://www.www.example.com": "www.example.com",
        "https://WWW.Example.com/a": "WWW.Example.com",
        "HTTPS://example.com/a": "HTTPS",
        "ftp://example.com/a": "ftp",
        "https://example.com?q=1": "example.com?q=1",
        "https:///a": "https",
        "https://www./a": "",
        "/a": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, extract_domain, cases) == cases


def test_canonicalise_url(spark):
    cases = {
        "https://www.a.test/x//#y/#z": "a.test/x",
        "www.http://a.test": "http://a.test",
        "http://a.test/\n": "a.test/\n",
        " https://a.test": " https://a.test",
        "https://#": "",
        None: None,
    }
    assert evaluate(spark, canonicalise_url, cases) == cases


def test_keyword_extraction(spark):
    cases = {
        "C++ AI": [],
        "Node.js state-of-the-art 2026": ["nodejs", "stateoftheart", "2026"],
        "don&#x27;t end.<p>Next &quot;Rust&quot;": [
            "donx27t",
            "endpnext",
            "quotrustquot",
        ],
        "café 日本語": ["caf"],
        "rust Rust\x0bRUST!": ["rust"] * 3,
        "one\N{NO-BREAK SPACE}two\r\nthree": ["onetwo", "three"],
        None: None,
    }

    def extract_keywords(text):
        return F.filter(split_words(text), lambda word: is_keyword(word))

    assert evaluate(spark, extract_keywords, cases) == cases


def test_split_words_accepts_arbitrary_separators(spark):
    cases = {"a-b]c\U0001f600d e\tf": ["a", "b", "c", "d", "ef"]}
    assert (
        evaluate(spark, lambda text: split_words(text, "]-\U0001f600"), cases) == cases
    )


def test_split_adjacent_words_keeps_empty_tokens_and_collapses_whitespace(spark):
    cases = {"one \t two --- three": ["one", "two", "", "three"]}
    assert evaluate(spark, split_adjacent_words, cases) == cases


def test_normalise_title_changes_only_ascii(spark):
    cases = {" \tÉTÉ  Time\n": "ÉtÉ time", "\N{NO-BREAK SPACE}A": "\N{NO-BREAK SPACE}a"}
    assert evaluate(spark, normalise_title, cases) == cases


def test_default_stopwords_are_distinct():
    assert len(set(DEFAULT_STOPWORDS)) == len(DEFAULT_STOPWORDS) == 77


def test_is_valid_json_requires_exactly_one_value(spark):
    valid = ["null", " [ ] ", '"a"', "-1.5e3", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{'a': 1}",
        '{"a": 1} x',
        "1 2",
        "1,2",
        "1] [",
        "NaN",
        "[1,]",
        "01",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_valid_json, cases) == cases


def test_to_integer_accepts_only_signed_digits_within_range(spark):
    invalid = ["", " 7", "7\n", "4.0", "1e3", "true", "2147483648", "٧", None]
    cases = {"42": 42, "+007": 7, "-2147483648": -(2**31)} | dict.fromkeys(invalid)
    assert evaluate(spark, lambda text: to_integer(text, "int"), cases) == cases


def test_parse_integer_array_returns_null_if_any_element_is_invalid(spark):
    invalid = ["null", "{}", "[1, null]", '[1, "2"]', "[1.0]", f"[{2**63}]"]
    cases = {"[]": [], "[ 3,\n3, -1 ]": [3, 3, -1]} | dict.fromkeys(invalid)
    assert evaluate(spark, parse_integer_array, cases) == cases


def test_from_epoch_seconds_returns_null_when_out_of_range(spark):
    cases = {
        1755000000: datetime(2025, 8, 12, 12, tzinfo=timezone.utc),
        253402300799: datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        253402300800: None,
        -(2**63): None,
    }
    assert evaluate(spark, from_epoch_seconds, cases, "bigint") == cases


def test_utc_date_parts_ignore_session_time_zone(spark):
    cases = {
        datetime(2026, 8, 23, 23, 59, 59, 999999, timezone.utc): (
            date(2026, 8, 23),
            7,
            23,
        ),
        datetime(1969, 12, 31, 0, 30, tzinfo=timezone.utc): (date(1969, 12, 31), 3, 0),
        datetime(9999, 12, 30, 23, 59, 59, 999999, timezone.utc): (
            date(9999, 12, 30),
            4,
            23,
        ),
    }

    def extract_date_parts(ts):
        return F.struct(utc_date(ts), utc_weekday(ts), utc_hour(ts))

    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        results = evaluate(spark, extract_date_parts, cases, "timestamp")
    assert {ts: tuple(parts.values()) for ts, parts in results.items()} == cases


def compute_scores(spark, rules, count_pairs):
    def score_pair(pair):
        return F.struct(
            rules.spike_score(pair[0], pair[1]), rules.direction(pair[0], pair[1])
        )

    results = evaluate(spark, score_pair, count_pairs, "array<int>")
    return {pair: tuple(result.values()) for pair, result in results.items()}


def test_spike_scores_and_directions_are_exact_at_thresholds(spark):
    cases = {
        (1, 0): (7 / 168, "rising"),
        (1, 6): (1 / 168, "rising"),
        (1, 7): (0, "flat"),
        (1, 8): (-1 / 168, "falling"),
        (11, 70): (7 / 168, "flat"),
        (9, 70): (-7 / 168, "flat"),
        (2**31 - 1, 0): ((2**31 - 1) / 24, "rising"),
    }
    assert compute_scores(spark, TrendRules(), cases) == cases


def test_trend_rules_support_custom_windows_and_margin(spark):
    rules = TrendRules(timedelta(hours=2), timedelta(hours=5), Fraction(1, 2))
    cases = {(3, 5): (0.5, "flat"), (4, 5): (1.0, "rising"), (1, 10): (-1.5, "falling")}
    assert compute_scores(spark, rules, cases) == cases


def test_trend_rules_reject_recent_window_longer_than_lookback():
    with pytest.raises(ValueError, match="lookback"):
        TrendRules(recent=timedelta(days=8))
