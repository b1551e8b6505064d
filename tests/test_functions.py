"""Tests for exact arithmetic, timestamp and text column expressions."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from holdfast.functions.exact import exact_mean, exact_sum, rounded_mean
from holdfast.functions.text import fill_template, stable_id, words
from holdfast.functions.times import (
    GRAINS,
    TICK,
    as_utc,
    format_timestamp_millis,
    period_start,
    time_bucket_index,
    time_bucket_start,
    in_time_range,
)
from holdfast.schemas import TableSpec
from tests.support import (
    AS_OF,
    DAY,
    HOUR,
    make_df,
    get_single_row,
    collect_rows,
    values,
)

# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 250_999)


def make_single_column_df(spark, data_type, column_values):
    return make_df(
        spark,
        TableSpec.of("cells", x=data_type),
        [{"x": value} for value in column_values],
    )


def evaluate_aggregate(spark, expression, column_values):
    return (
        make_single_column_df(spark, "double", column_values).agg(expression).first()[0]
    )


def test_sums_are_exact_to_the_cent(spark):
    assert evaluate_aggregate(spark, exact_sum("x"), [4999.7, 0.1, 0.2, None]) == 5000.0


def test_exact_mean_avoids_floating_point_error_at_threshold(spark):
    assert (0.1 + 0.7) / 2 < 0.4
    assert evaluate_aggregate(spark, exact_mean("x"), [0.1, 0.7, None]) == 0.4


def test_exact_sum_does_not_overflow_on_extreme_values(spark):
    assert evaluate_aggregate(spark, exact_sum("x"), [1e300, 1.0]) == pytest.approx(
        1e300
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ([0.5, 0.501], 0.501),
        ([-0.5, -0.501], -0.501),
        ([0.5, 0.5009], 0.5),
        ([None], None),
    ],
)
def test_rounded_mean_rounds_half_away_from_zero(spark, cells, expected):
    assert evaluate_aggregate(spark, rounded_mean("x", 3), cells) == expected


def test_converts_timezone_aware_datetime_to_utc():
    assert as_utc(datetime(2024, 1, 31, 2, tzinfo=timezone(2 * HOUR))) == AS_OF


def test_time_range_includes_start_and_excludes_end(spark):
    timestamps = [AS_OF - TICK, AS_OF, AS_OF + DAY - TICK, AS_OF + DAY, None]
    filtered_df = make_single_column_df(spark, "timestamp_ntz", timestamps).where(
        in_time_range("x", AS_OF, AS_OF + DAY)
    )
    assert values(filtered_df, "x") == timestamps[1:3]


def test_time_buckets_round_down_before_and_after_epoch(spark):
    width = timedelta(seconds=5)
    timestamps_df = make_single_column_df(
        spark, "timestamp_ntz", [datetime(1970, 1, 1) - TICK, DST_GAP_TIMESTAMP]
    )
    buckets_df = timestamps_df.withColumn("slot", time_bucket_index("x", width))
    assert values(
        buckets_df.withColumn("start", time_bucket_start("slot", width)), "start"
    ) == [
        datetime(1969, 12, 31, 23, 59, 55),
        datetime(2024, 3, 10, 2, 30, 15),
    ]


def test_period_start_ignores_session_timezone(spark):
    start_columns = [period_start("x", grain).alias(grain) for grain in GRAINS]
    assert get_single_row(
        make_single_column_df(spark, "timestamp_ntz", [DST_GAP_TIMESTAMP]).select(
            *start_columns
        )
    ) == {
        "hour": datetime(2024, 3, 10, 2),
        "day": datetime(2024, 3, 10),
        "week": datetime(2024, 3, 4),
        "month": datetime(2024, 3, 1),
        "quarter": datetime(2024, 1, 1),
        "year": datetime(2024, 1, 1),
    }


def test_formatted_timestamp_is_truncated_and_padded_to_milliseconds(spark):
    timestamps_df = make_single_column_df(
        spark, "timestamp_ntz", [AS_OF, DST_GAP_TIMESTAMP]
    )
    assert values(
        timestamps_df.withColumn("text", format_timestamp_millis("x")), "text"
    ) == [
        "2024-01-31 00:00:00.000",
        "2024-03-10 02:30:15.250",
    ]


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    text_df = make_single_column_df(
        spark, "string", [" ERR_500-err ", "ÉCHEC réseau", "???", None]
    )
    tokens = [row["x"] for row in collect_rows(text_df.select(words("x").alias("x")))]
    assert tokens == [["err", "500", "err"], ["échec", "réseau"], [], []]


def test_fill_template_inserts_values_verbatim(spark):
    template_expr = fill_template("{{{name}}} is {name}", {"name": F.col("x")})
    assert make_single_column_df(spark, "string", ["'{name}' $1"]).select(
        template_expr
    ).first()[0] == ("{'{name}' $1} is '{name}' $1")


def test_fill_template_rejects_unknown_placeholder(spark):
    with pytest.raises(ValueError, match="unknown placeholder"):
        fill_template("{balance}", {"name": F.col("x")})


def test_stable_id_depends_on_part_boundaries(spark):
    parts = [("ab", "c"), ("ab", "c"), ("a", "bc")]
    first_id, repeated_id, other_id = (
        spark.range(1).select(*(stable_id(*map(F.lit, p)) for p in parts)).first()
    )
    assert first_id == repeated_id != other_id
    assert re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", first_id)
