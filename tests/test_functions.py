from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.functions import (
    cents_to_dollars,
    days_between,
    hours_between,
    json_string,
    local_time,
    lower_case,
    micros_between,
    safe_divide,
)


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    assert evaluate(
        spark, *(cents_to_dollars(F.lit(cents), 0) for cents in (250, -250, 249, None))
    ) == [3, -3, 2, None]


def test_cents_to_dollars_is_exact_beyond_double_precision(spark):
    assert evaluate(spark, cents_to_dollars(F.lit(2**63 - 1))) == [
        Decimal("92233720368547758.07")
    ]


def test_safe_divide_returns_default_only_for_zero_or_null_denominator(spark):
    pairs = [(1, 4), (1, 0), (1, None), (None, 4), (None, 0)]
    assert evaluate(spark, *(safe_divide(F.lit(a), F.lit(b)) for a, b in pairs)) == [
        0.25,
        0,
        0,
        None,
        0,
    ]
    assert evaluate(spark, safe_divide(F.lit(1), F.lit(0), default=-1)) == [-1]


def test_safe_divide_does_not_return_negative_zero(spark):
    assert str(evaluate(spark, safe_divide(F.lit(0), F.lit(-3)))) == "[0.0]"


def test_time_differences_ignore_daylight_saving(spark):
    before_dst = local_time(datetime(2024, 3, 9, 23, 30))
    in_dst_gap = local_time(datetime(2024, 3, 10, 2, 30, 0, 1))
    assert evaluate(
        spark,
        micros_between(before_dst, in_dst_gap),
        days_between(in_dst_gap, before_dst),
    ) == [10_800_000_001, -1]
    assert evaluate(
        spark, hours_between(before_dst, local_time(datetime(2024, 3, 10, 4)))
    ) == [4.5]


def test_json_string_extracts_only_top_level_strings_from_valid_json(spark):
    # Synthetic test data; the later documents are deliberately malformed.
    expected = {
        '{"c": "a\\n\\u00e9\\""}': 'a\né"',
        ' {"d": {"c": "inner"}, "c": ""} ': "",
        '{"c": "a", "d": {"x": 1, "x": 2}}': "a",
        '{"d": {"c": "inner"}}': None,
        '{"C": "a"}': None,
        '{"c": 1}': None,
        '{"c": ["a"]}': None,
        '{"c": null}': None,
        '[{"c": "a"}]': None,
        '"c"': None,
        "": None,
        '{"c": "a"': None,
        '{"c": "a",}': None,
        '{"c": "a"}}': None,
        '{"c": "a"} junk': None,
        '{"c": "a"},"x":1': None,
        '{"c": "a"},"complete":true} junk': None,
        '{"c": "a"},{"c": "b"}': None,
        '{"c": "a", "d": NaN}': None,
        "{'c': 'a'}": None,
    }
    actual = evaluate(
        spark, *(json_string(F.lit(document), "c") for document in expected)
    )
    assert dict(zip(expected, actual)) == expected


def test_lower_case_follows_unicode(spark):
    texts = ["INFO@X.TEST", "ÉCLAIR", "İI", "ΟΔΟΣ", "STRAẞE", ""]
    assert evaluate(spark, *(lower_case(F.lit(text)) for text in texts)) == [
        text.lower() for text in texts
    ]
