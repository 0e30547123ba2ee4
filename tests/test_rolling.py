"""Rolling profiles against profiles of the same bids filed under one day."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir, rows_of
from twinseek.plans import jobs, rolling
from twinseek.sources.tables import Tables


def test_equals_a_profile_of_all_bids_of_the_window(spark, scratch):
    tables = Tables(spark, data_dir("sf0.01"))
    found = rolling.rolling_profile(spark, tables.folder).collect()
    days = tables.days()
    assert {(r.day, r.window) for r in found} == {(d, w) for d in days for w in (3, 7)}
    for day, window in ((days[-1], 3), (days[-1], 7), (days[1], 7)):
        first = str(dt.date.fromisoformat(day) - dt.timedelta(days=window - 1))
        folder = f"{scratch}/{day}-{window}"
        tables.bid_log.where(F.col("dt").between(first, day)).withColumn("dt", F.lit(day)).write.parquet(f"{folder}/bid_log.parquet")
        tables.id_map_log.write.parquet(f"{folder}/id_map_log.parquet")
        expected = jobs.build_candidate_set(spark, folder, day=day).collect()
        mine = [tuple(r)[2:] for r in found if (r.day, r.window) == (day, window)]
        assert rows_of(mine, None) == rows_of(map(tuple, expected), None)


def test_a_new_day_reads_no_earlier_bids_and_moves_no_stored_activity(spark, scratch):
    tables = Tables(spark, data_dir("sf0.01"))
    days = tables.days()
    store = rolling.ActivityStore(spark, f"{scratch}/parts", buckets=8)
    for day in days:
        # Only this day's bids can be read.
        assert store.add(tables.bid_log.where(F.col("dt") == day), days[:days.index(day) + 1]) == [day]
    assert store.add(tables.bid_log, days) == []
    whole = rolling.ActivityStore(spark, f"{scratch}/whole", buckets=8)
    whole.add(tables.bid_log, days)
    assert rows_of(map(tuple, store.read(days).collect()), None) == rows_of(map(tuple, whole.read(days).collect()), None)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = jobs.id_map_clean(spark, tables.folder)
        plan = pairs.join(whole.read(days).withColumnRenamed("day", "active"), "aguserid")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    stored = plan[plan.index("SortMergeJoin"):].split("\n")
    scan = next(i for i, line in enumerate(stored) if "SelectedBucketsCount" in line)
    above = stored[scan - 4:scan]
    assert "8 out of 8" in stored[scan] and not any("Exchange" in line for line in above)
