"""Boundary tests of the column expressions."""

import pytest
from pyspark.sql import functions as F

from twinseek.functions import bins
from twinseek.functions.hashing import hash32, hash_fraction_keep, hash_wave
from twinseek.functions.tags import audience_tag, tag_message
from twinseek.functions.text import drop_trailing_empty_split, trim_control
from twinseek.functions.timeparse import hour_of_day, is_late


def one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} {t}" for n, t in
                                                                             [(n, _type(cols[n])) for n in names]))
    return df.select(expr.alias("r")).collect()[0].r


def _type(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    return "string"


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 1), (5, 5), (6, 6), (13, 6), (14, 0)])
def test_site_bin(spark, n, expected):
    assert one(spark, bins.site_bin(F.col("n")), n=n) == expected


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 1), (3, 3), (4, 4), (8, 4), (9, 0)])
def test_bid_bin(spark, n, expected):
    assert one(spark, bins.bid_bin(F.col("n")), n=n) == expected


@pytest.mark.parametrize("n,expected", [(0, None), (1, 1), (14, 14), (15, 15), (19, 15), (20, 16)])
def test_hour_bin(spark, n, expected):
    assert one(spark, bins.hour_bin(F.col("n")), n=n) == expected


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 1), (6, 6), (7, 0)])
def test_ip_bin(spark, n, expected):
    assert one(spark, bins.ip_bin(F.col("n")), n=n) == expected


@pytest.mark.parametrize("n,expected", [(0, None), (4, 4), (5, 5), (7, 5), (8, None), (9, 6)])
def test_ua_bin(spark, n, expected):
    assert one(spark, bins.ua_bin(F.col("n")), n=n) == expected


@pytest.mark.parametrize("a,b,expected", [(0, 1, None), (2, 1, 0), (5, 2, 1), (5, 1, 1), (6, 1, 2), (9, 1, 2),
                                          (10, 1, 3), (12, 1, 3), (13, 1, 4), (50, 1, 4), (51, 1, 5), (1, 0, 5)])
def test_bid_hour_rate(spark, a, b, expected):
    assert one(spark, bins.bid_hour_rate(F.col("a"), F.col("b")), a=a, b=b) == expected


@pytest.mark.parametrize("a,b,expected", [(8, 10, 0), (9, 10, 1), (12, 10, 1), (13, 10, 2), (2, 1, 2), (21, 10, 3)])
def test_site_hour_rate(spark, a, b, expected):
    assert one(spark, bins.site_hour_rate(F.col("a"), F.col("b")), a=a, b=b) == expected


@pytest.mark.parametrize("a,b,expected", [(12, 1, 0), (13, 1, 1), (36, 1, 1), (37, 1, 2), (5, 0, 2)])
def test_bid_ip_rate(spark, a, b, expected):
    assert one(spark, bins.bid_ip_rate(F.col("a"), F.col("b")), a=a, b=b) == expected


@pytest.mark.parametrize("a,b,expected", [(1, 1, 0), (3, 2, 1), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, 4),
                                          (7, 1, 4), (8, 1, 5), (3, 0, 5)])
def test_site_ip_rate(spark, a, b, expected):
    assert one(spark, bins.site_ip_rate(F.col("a"), F.col("b")), a=a, b=b) == expected


# Made-up bid times for the test, including deliberately malformed ones.
@pytest.mark.parametrize("time,expected", [
    ("2024-01-01 07:05:00", 7), ("x 7", 7), ("2025-06-02 7:5:3", 7), ("2025-06-02 00:00:00", 0),
    ("2025-06-02 23:59:59", 23), (None, None), ("2024-01-01T07:05:00", None), ("2024-01-01  07:05:00", None),
    ("x 25:00", None), ("2025-06-02 24:00:00", None), ("2025-06-02 ab:00:00", None), ("2025-06-02", None),
    ("2025-06-02 7.5:00", None)])
def test_hour_of_day(spark, time, expected):
    df = spark.createDataFrame([(time,)], "t string")
    assert df.select(hour_of_day(F.col("t")).alias("h")).collect()[0].h == expected


def test_late_flag(spark):
    df = spark.createDataFrame([("2025-06-01 23:00:00", "2025-06-02"), ("2025-06-02 01:00:00", "2025-06-02"),
                                ("2025-06-01T23:00:00", "2025-06-02")], "t string, dt string")
    h = hour_of_day(F.col("t"))
    assert [r.l for r in df.select(is_late(F.col("t"), F.col("dt"), h).alias("l")).collect()] == [True, False, False]


# Made-up log lines for the test, with trailing separators and a stray carriage return.
@pytest.mark.parametrize("line,expected", [
    ("a\tb", ["a", "b"]), ("a\tb\t\t", ["a", "b"]), ("a\t\tb", ["a", "", "b"]), ("a\t\r", ["a", "\r"]),
    ("", [""]), ("\ta", ["", "a"])])
def test_split_drops_trailing_empty_fields(spark, line, expected):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(drop_trailing_empty_split(F.col("l"), "\t").alias("f")).collect()[0].f == expected


def test_trim_control(spark):
    # Made-up text padded with control characters for the test.
    df = spark.createDataFrame([(" \t a b \r\n",), ("\x01x\x1f",), ("é ",)], "s string")
    assert [r.s for r in df.select(trim_control(F.col("s")).alias("s")).collect()] == ["a b", "x", "é"]


def test_hash_draws_match_md5(spark):
    import hashlib
    df = spark.createDataFrame([("S1", "u1"), ("", "x")], "a string, u string")
    got = [r.h for r in df.select(hash32(42, F.col("a"), F.col("u")).alias("h")).collect()]
    want = [int(hashlib.md5(f"42:{a}:{u}".encode()).hexdigest()[:8], 16) for a, u in [("S1", "u1"), ("", "x")]]
    assert got == want
    waves = df.select(hash_wave(42, 5, F.col("a")).alias("w")).collect()
    assert [r.w for r in waves] == [int(hashlib.md5(f"42:{a}".encode()).hexdigest()[:8], 16) % 5 for a in ["S1", ""]]
    assert df.select(hash_fraction_keep(42, 1.0, F.col("a"), F.col("u")).alias("k")).collect()[0].k


def test_tag_and_message_text(spark):
    df = spark.createDataFrame([("a1", "x,y")], "agsid string, tag string")
    row = df.select(audience_tag("1001", "2401020304").alias("t"),
                    tag_message("-1", F.col("agsid"), F.col("tag"), "2024-01-02 03:04:05").alias("m")).collect()[0]
    assert row.t == "{X:MO!Y:LK!Z:01!C:1001!V:1!T:2401020304}"
    assert row.m == "-1\t\ta1\tx!y|~|2024-01-02 03:04:05"
