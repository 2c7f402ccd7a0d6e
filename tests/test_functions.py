import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threadmood.functions import calendar, forum, logits, text
from threadmood.schemas import SENTIMENTS


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against (input, expected) pairs."""

    def run(expression, cases):
        inputs, expected = zip(*cases)
        result_df = spark.createDataFrame(pa.table({"x": inputs})).select(expression)
        assert result_df.toArrow().column(0).to_pylist() == list(expected)

    return run


def test_clean_text(check):
    cases = [
        ('  Say\t"Hi"\n', "say 'hi'"),
        ("a \x0b\x0c\r\n b\x0bc", "a b c"),
        ("a é b", "a  b"),
        ("é a\xa0b 😀", " ab "),
        ("\N{KELVIN SIGN}", ""),
        (None, None),
    ]
    check(text.clean_text("x"), cases)


def test_word_count_includes_empty_tokens(check):
    check(text.word_count("x"), [("a  b", 3), ("", 1), (" é ", 3), (None, None)])


def test_url_count(check):
    cases = [
        ("none", 0),
        ("http://a https://b", 2),
        ("http://ahttp://b", 1),
        ("https:// x", 0),
    ]
    check(text.url_count("x"), cases)


def test_uppercase_word_count(check):
    cases = [
        ("I AM OK! U.S. A1 42 Hello ÉTÉ", 5),
        ("AB\xa0CD\u3000EF\x85GH", 4),
        ("ǅA Aé éA 1A", 1),
        ("𝐀 𝐀𝐁 A😀", 2),
        ("", 0),
        (None, 0),
    ]
    check(text.uppercase_word_count("x"), cases)


def test_extract_alpha_tokens(check):
    check(
        text.extract_alpha_tokens("x", 3),
        [("It's naïve", ["It", "s", "na"]), ("42", [])],
    )


def test_is_moderator(check):
    check(
        forum.is_moderator("x"),
        [("AutoModerator", True), ("mod_team", False), (None, False)],
    )


def test_parent_comment_id(check):
    check(
        forum.parent_comment_id("x"),
        [("t1_t1_a", "t1_a"), ("t3_a", None), ("t1xa", None)],
    )


@pytest.mark.parametrize(
    ("grain", "labels"),
    [
        ("hour", ["2023-12-31 23:00:00", "2024-01-01 00:00:00", "1970-01-01 00:00:00"]),
        ("day", ["2023-12-31", "2024-01-01", "1970-01-01"]),
        ("week", ["2023-12-25", "2024-01-01", "1969-12-29"]),
        ("month", ["2023-12-01", "2024-01-01", "1970-01-01"]),
    ],
)
def test_buckets_use_utc_regardless_of_session_time_zone(check, grain, labels):
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(1970, 1, 1, 0, 30, tzinfo=UTC),
    ]
    check(
        calendar.bucket_label(calendar.bucket_start("x", grain), grain),
        zip(timestamps, labels),
    )


def test_unknown_grain_raises():
    with pytest.raises(ValueError, match="grain"):
        calendar.bucket_start("x", "year")


def test_epoch_converts_to_utc_date_and_time(check):
    timestamp = calendar.epoch_to_timestamp(F.col("x"))
    check(calendar.utc_date(timestamp), [(1704621600, date(2024, 1, 7)), (2**62, None)])
    check(
        calendar.format_utc_time(timestamp),
        [(1704621600, "10:00"), (1704589559, "01:05")],
    )


def test_well_formed_logits(check):
    malformed = [None, [], [1.0] * 2, [1.0] * 4, [1.0, None, 1.0], [1.0, 1.0, math.nan]]
    cases = [([1.0, -900.0, 0.0], True), ([-math.inf, 1.0, 1.0], False)]
    check(
        logits.is_well_formed("x", 3), cases + [(value, False) for value in malformed]
    )


def test_softmax_is_numerically_stable_for_extreme_logits(check):
    cases = [
        ([900.0, 900.0, -900.0], [0.5, 0.5, 0.0]),
        ([-1e308, 1e308, 0.0], [0.0, 1.0, 0.0]),
    ]
    check(F.array(*logits.softmax("x", 3)), cases)


def test_argmax_label_returns_first_label_on_tie(check):
    cases = [
        ([0.4, 0.4, 0.2], "negative"),
        ([-1.0, -0.0, 0.0], "neutral"),
        (None, None),
    ]
    check(logits.argmax_label("x", SENTIMENTS), cases)
