"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, length, lit

from martwright.functions import aggregates, dates, html, json, numbers, rules, text
from martwright.operators.reshape import create_small_dataframe

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = create_small_dataframe(spark, zip(cases), f"x {data_type}")
        assert (
            dict(zip(cases, (row[0] for row in df.select(column_fn("x")).collect())))
            == cases
        )

    return assert_cases


def test_whitespace_handling_is_unicode_aware(check):
    check(text.strip, {f"\t a  b{NBSP}{WIDE_SPACE}": "a  b", "": "", None: None})
    check(text.clean_text, {f" a{NBSP}\n b ": "a b", WIDE_SPACE: None})
    check(text.word_count, {f"a{NBSP}b  c": 3, " ": 0})


def test_text_normalization_and_splitting(check):
    check(text.sentence_case, {"éLAN van DYKE": "Élan van dyke", "": "", None: None})
    check(lambda x: text.split_part(x, "@", 1), {"a@b@c": "b", "plain": None, "a@": ""})
    check(text.split_distinct, {f" b,a{NBSP},, b,A": ["b", "a", "A"], ",": []})
    check(text.match_key, {"노달로 21-5 (B1)": "노달로215b1", " - ": None})


def test_surrogate_key_treats_null_as_empty_string(check):
    def hash_key(joined: str) -> str:
        return "K_" + hashlib.sha256(joined.encode()).hexdigest()[:12]

    check(
        lambda x: text.surrogate_key("K_", x, lit("가")),
        {"a": hash_key("a|가"), None: hash_key("|가"), "": hash_key("|가")},
    )


def test_complete_address_prepends_only_missing_parts(check):
    cases = {
        "City Ward 1": "City Ward 1",
        "Ward 1": "City Ward 1",
        "Lane 1": "City Ward Lane 1",
    }
    check(lambda x: text.complete_address(x, lit("Ward"), lit("City")), cases)


def test_numeric_parsers_accept_only_plain_decimal_notation(check):
    invalid_cases = dict.fromkeys(
        ["nan", "Infinity", "1e3", "12d", "1,000", "", "-", "7\n", None]
    )
    check(
        numbers.parse_decimal, {"19.0": 19.0, "-0.5": -0.5, "007": 7.0} | invalid_cases
    )
    check(
        numbers.parse_integer,
        {"19.0": 19, "-3": -3, "12276677700": 12276677700, "18.5": None, "9" * 30: None}
        | invalid_cases,
    )


def test_rounding_and_ratios(check):
    check(lambda x: numbers.round_half_even(x, 2), {0.125: 0.12, 0.375: 0.38}, "double")
    check(
        lambda x: numbers.percent_change(x, lit(6)),
        {4: 50.0, 0: None, None: None},
        "int",
    )
    check(numbers.age_decade, {1: "0", 29: "20", 100: "100", 0: None, 999: None}, "int")


def test_invalid_dates_parse_to_null(check):
    check(
        dates.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024": None,
            "2024-01-01x": None,
        },
    )
    check(
        lambda x: dates.parse_date(x, dates.SLASHED_DATE),
        {"2024/3/7": date(2024, 3, 7), "2024/13/1": None},
    )
    check(
        lambda x: dates.parse_date(x, dates.COMPACT_DATE),
        {"20260814": date(2026, 8, 14), "2026081": None},
    )
    check(
        dates.extract_year,
        {"2019년": 2019, "2024.0": 2024, "1850": None, "320215": 2021},
    )


def test_timestamp_arithmetic_ignores_daylight_saving(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(dates.hour_start, {dst_gap_time: datetime(2024, 3, 10, 2)}, "timestamp_ntz")
    check(
        lambda x: dates.seconds_between(expr("TIMESTAMP_NTZ '2024-03-10'"), x),
        {dst_gap_time: 9000},
        "timestamp_ntz",
    )


def test_rule_matching_bucketing_and_recoding(check):
    check(
        lambda x: rules.first_matching_rule(
            [("x > 1", "it's big"), ("x > 0", "small")]
        ),
        {2: "it's big", 1: "small", 0: None},
        "int",
    )
    check(
        lambda x: rules.bucketize(x, [0, 5, 9], ["a", "b"]),
        {0: "a", 5: "b", 9: None},
        "int",
    )
    check(
        lambda x: rules.bucketize(x, [0, 5, 9], ["a", "b"], right_closed=True),
        {0: None, 5: "a", 9: "b"},
        "int",
    )
    check(
        lambda x: rules.recode(x, {"a": "b"}, keep_unmapped=True),
        {"a": "b", "c": "c", None: None},
    )


def test_json_field_rejects_malformed_json_and_trailing_content(check):
    malformed_cases = dict.fromkeys(
        [
            '{"a":"1","b',
            '{"a":"1"',
            '{"a":"1"} junk',
            '{"a":"1"}}',
            "{'a':'1'}",
            "[1]",
            "",
            None,
        ]
    )
    suffixes = [
        ',"error":"x"',
        ",{}",
        ",",
        '],"x":[1',
        ',{"_seal":0}]}',
        ',"end":true}',
    ]
    malformed_cases |= dict.fromkeys('{"a":"1"}' + suffix for suffix in suffixes)
    check(
        lambda x: json.json_field(x, "a"),
        {'{"b":[1],"a":3}': "3", '{"a":null}': None, "{}": None} | malformed_cases,
    )


def extract_box_text(column: str):
    return html.extract_page_records(
        column, lambda page: [(page.text_of(css_class="box"),)], "text string"
    )[0]["text"]


def test_selectors_handle_nesting_and_match_exact_class_names(check):
    cases = {
        '<div class="x box"><div>a</div>b</div><div>c</div>': "a b",
        "<DIV id=1 class=box>a</DIV>": "a",
        "<p class='box'>open<p>next": "open",
        '<i class="boxer">no</i><i data-class="box">no</i>': None,
        '<b class="box" title="1 > 0">1 &lt;b&gt; &amp;amp;&nbsp;&#8230;<br>2 < 3</b>': "1 <b> &amp; … 2 < 3",
        '<b class="box">&#99999999; &amp; &apos;</b>': "\N{REPLACEMENT CHARACTER} & '",
        '<b class="box">&starf;&excl;&AMP;&#150;</b>': "★!&–",
        '<div class="box">start'
        + "<div>" * 5000
        + "deep"
        + "</div>" * 5000
        + "end</div>no": "start deep end",
        '<div class="box">a</span>b<![odd]>c<br/>d<hr></hr>e</div>no': "a bc d e",
        '<b class="box">a<!-- <i>never closed</i>': "a",
        None: None,
        '<!-- <b class="box">no</b> --><script>"<b class=box>no</b>"</script><b class="box"> </b>': None,
    }
    check(extract_box_text, cases)


def test_selectors_handle_very_long_elements(check):
    page = '<div class="box">' + "<div><b>w</b></div>" * 30_000 + "</div>"
    check(lambda x: length(extract_box_text(x)), {page: 59_999})


def test_constant_column_has_zero_variance_and_skew_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("id", "0.1D AS x")
    summary_df = df.agg(
        aggregates.sample_variance("x"),
        aggregates.adjusted_skew("x"),
        aggregates.pearson("x", "id"),
    )
    assert tuple(summary_df.first()) == (0.0, 0.0, None)
