"""Column functions: date cleaning, keys, rounding and exact money."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import normalize_timestamps, round_to_long, surrogate_key


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12/1/10 8:26", dt.datetime(2010, 12, 1, 8, 26)),
        ("  12/1/10 8:26 ", dt.datetime(2010, 12, 1, 8, 26)),
        ("1/5/2021 14:31", dt.datetime(2021, 1, 5, 14, 31)),
        ("2021-07-06 13:33:32", dt.datetime(2021, 7, 6, 13, 33, 32)),
        ("2021-7-6 3:33:32", dt.datetime(2021, 7, 6, 3, 33, 32)),
        ("3/27/11 1:30", dt.datetime(2011, 3, 27, 1, 30)),
        ("1/1/69 0:00", dt.datetime(2069, 1, 1, 0, 0)),
        ("1/1/70 0:00", dt.datetime(1970, 1, 1, 0, 0)),
        ("2/30/22 10:00", None),
        ("2/29/24 10:00", dt.datetime(2024, 2, 29, 10, 0)),
        ("11/22/21 8:16:60", None),
        ("2021-01-01 10:00:60", None),
        ("1/1/21 24:00", None),
        ("1/1/21 10:60", None),
        ("1/1/21 10:5", None),
        ("31/01/2021 10:25", None),
        ("1/1/021 10:00", None),
        ("n/a", None),
        ("#VALUE!", None),
        ("", None),
        (None, None),
    ],
)
def test_normalize_timestamps(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(normalize_timestamps(F.col("t"))).first()[0] == expected


def test_surrogate_key_is_injective_on_separators_and_nulls(spark):
    rows = [("A-B", "C"), ("A", "B-C"), ("A|B", "C"), ("A", "B|C"), (None, "x"), ("", "x"), ("~", "x"), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert all(k is not None and len(k) == 32 for k in keys)
    assert len(set(keys)) == len(rows)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (12345.0,), (None,), (1e30,)], "x double")
    assert [r[0] for r in df.select(round_to_long("x")).collect()] == [3, -3, 12345, None, None]
