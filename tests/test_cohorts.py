"""Hand-sized cohorts and profiles: repeated conversions, app and null-app
traffic, null sites, empty and unmapped devices."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from twinseek.operators import cohorts
from twinseek.operators.profile import site_activity
from twinseek.sources.bids import scoring_bids, training_bids

DAY = "2024-01-01"
BID_SCHEMA = ("source string, dt string, aguserid string, app boolean, site string, time string, ip string, "
              "browser string, ua string, ingest_ts timestamp_ntz")


def bid(aguserid, app, site, hhmm, browser="b"):
    return ("src", DAY, aguserid, app, site, f"{DAY} {hhmm}:00", "10.0.0.1", browser, "ua",
            dt.datetime(2024, 1, 1))


def inputs(spark):
    # Made-up identity pairs, conversions and bids for the test.
    pairs = spark.createDataFrame(
        [("a1", "u1"), ("a2", "u2"), ("a2", "u3"), ("a3", "u4"), ("a4", ""), ("a5", "u9")],
        "agsid string, aguserid string")
    conversions = spark.createDataFrame([("1001", "a1"), ("1001", "a1")], "cid_dir string, agsid string")
    bids = spark.createDataFrame([
        bid("u1", False, "s1", "01:00"), bid("u1", False, "s2", "01:30"), bid("u1", False, "s2", "02:00"),
        bid("u1", True, "s3", "03:00"), bid("u1", None, "s3", "04:00"), bid("u2", False, "s1", "05:00"),
        bid("u3", False, None, "06:00"), bid("u4", False, "s1", "07:00", browser=None),
        bid("", False, "s1", "08:00"), bid(None, False, "s1", "09:00"), bid("u7", False, "s1", "10:00"),
    ], BID_SCHEMA)
    return pairs, conversions, bids


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_training_set_hand_case(spark):
    pairs, conversions, bids = inputs(spark)
    activity = site_activity(training_bids(bids, DAY))
    got = cohorts.training_set(pairs, conversions, activity, "1001", seed=42, fraction=1.0)
    cols = ["agsid", "hourcount", "sitenum", "bidnum", "bidhourrate", "sitehourrate", "label"]
    assert rows(got, cols) == [("a1", 2, 2.0, 4.0, 1, 1, 1), ("a2", 1, 1.0, 1.0, 0, 1, 0), ("a4", 1, 1.0, 1.0, 0, 1, 0)]


def test_deduped_seed_equals_its_candidate_profile_on_training_bids(spark):
    pairs, conversions, bids = inputs(spark)
    activity = site_activity(training_bids(bids, DAY))
    got = cohorts.training_set(pairs, conversions, activity, "1001", 42, 1.0, dedupe_seeds=True)
    a1 = got.where(F.col("agsid") == "a1").collect()[0]
    assert (a1.hourcount, a1.bidnum, a1.bidhourrate) == (2, 3.0, 0)


def test_candidate_set_hand_case(spark):
    pairs, _, bids = inputs(spark)
    rows_ok, malformed = scoring_bids(bids, DAY)
    got = cohorts.candidate_set(pairs, site_activity(rows_ok))
    cols = ["agsid", "hourcount", "sitecount", "bidcount", "sitenum", "bidnum", "bidhourrate", "sitehourrate"]
    assert rows(got, cols) == [("a1", 2, 2, 3, 2.0, 3.0, 0, 1), ("a2", 2, 2, 2, 2.0, 2.0, 0, 1),
                               ("a3", 1, 1, 1, 1.0, 1.0, 0, 1)]
    assert malformed.count() == 0


def test_shared_device_credits_every_person(spark):
    pairs = spark.createDataFrame([("p1", "d"), ("p2", "d")], "agsid string, aguserid string")
    bids = spark.createDataFrame([bid("d", False, "s1", "01:00"), bid("d", False, "s1", "01:00")], BID_SCHEMA)
    got = cohorts.candidate_set(pairs, site_activity(scoring_bids(bids, DAY)[0]))
    assert rows(got, ["agsid", "bidcount"]) == [("p1", 2), ("p2", 2)]


def test_unreadable_times_are_set_aside(spark):
    # Made-up bid rows for the test with deliberately malformed times.
    pairs = spark.createDataFrame([("p1", "d")], "agsid string, aguserid string")
    data = [bid("d", False, "s1", "01:00")]
    for t in [None, f"{DAY}T01:00:00", f"{DAY}  01:00:00", f"{DAY} 25:00:00"]:
        data.append(("src", DAY, "d", False, "s1", t, "ip", "b", "ua", dt.datetime(2024, 1, 1)))
    bids = spark.createDataFrame(data, BID_SCHEMA)
    good, bad = scoring_bids(bids, DAY)
    assert bad.count() == 4
    assert cohorts.candidate_set(pairs, site_activity(good)).collect()[0].bidcount == 1


def test_negative_sample_is_repeatable_and_partition_independent(spark):
    pairs = spark.range(5000).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("agsid"),
                                     F.concat(F.lit("d"), (F.col("id") % 97).cast("string")).alias("aguserid"))
    conv = spark.createDataFrame([("c", "S1")], "cid_dir string, agsid string")
    a = cohorts.negative_sample(pairs, conv, "c", 42, 0.1)
    b = cohorts.negative_sample(pairs.repartition(7), conv, "c", 42, 0.1)
    ra, rb = rows(a, ["agsid", "aguserid"]), rows(b, ["agsid", "aguserid"])
    assert ra == rb and 350 < len(ra) < 650 and ("S1", "d1") not in ra


PROFILE = ["hourcount", "sitecount", "bidcount"]


def credited_row_by_row(pairs, bids, keys, on):
    """Reference: every bid of a device credited to each of its keys, nothing merged before."""
    joined = pairs.select(*dict.fromkeys([*keys, *on])).join(bids.where("hour is not null"), on)
    return joined.groupBy(*keys).agg(F.countDistinct("hour").alias("hourcount"), F.countDistinct(F.struct("site")).alias("sitecount"),
                                     F.count(F.lit(1)).alias("bidcount"))


def rows_of_df(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_equals_row_by_row_credit(spark, sf):
    import os
    from twinseek.operators.profile import profile_counts
    from twinseek.sources.bids import with_hour
    from twinseek.sources.tables import Tables
    from twinseek.sources.textlogs import parse_id_map
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf))
    pairs, _ = parse_id_map(tables.id_map_log)
    bids = with_hour(tables.bid_log.where((F.col("app") == F.lit(False)) & F.col("aguserid").isNotNull()))
    bids = bids.select(F.col("dt").alias("day"), "aguserid", "site", "hour")
    act = site_activity(bids, ["day"])
    keys, on = ["day", "agsid"], ["day", "aguserid"]
    assert rows_of_df(profile_counts(pairs, act, keys, on), keys + PROFILE) == \
        rows_of_df(credited_row_by_row(pairs, bids, keys, on), keys + PROFILE)


def test_device_shared_by_every_person(spark):
    # Every person shares device "h"; some also have their own devices visiting
    # the same and other sites.
    pairs = spark.createDataFrame([("p1", "h"), ("p2", "h"), ("p3", "h"), ("p1", "d1"), ("p2", "d2"),
                                   ("p2", "g"), ("p3", "g")], "agsid string, aguserid string")
    bids = spark.createDataFrame([
        bid("h", False, "s1", "01:00"), bid("h", False, None, "02:00"), bid("h", False, "s2", "02:30"),
        bid("d1", False, "s1", "03:00"), bid("d1", False, "s9", "03:00"), bid("d2", False, None, "05:00"),
        bid("g", False, "s2", "06:00"), bid("g", False, "s7", "07:00")], BID_SCHEMA)
    from twinseek.operators.profile import profile_counts
    found = profile_counts(pairs, site_activity(scoring_bids(bids, DAY)[0]), ["agsid"])
    assert rows_of_df(found, ["agsid"] + PROFILE) == [("p1", 3, 4, 5), ("p2", 5, 4, 6), ("p3", 4, 4, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "aguserid" in joins[0] and "site" not in joins[0]
