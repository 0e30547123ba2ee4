"""Repaired candidate profiles against a full rebuild."""

from pyspark.sql import functions as F

from compare import data_dir, rows_of
from twinseek.plans import jobs, repair
from twinseek.sources.tables import Tables


def rows(df):
    return rows_of(map(tuple, df.collect()), None)


def test_repair_equals_full_rebuild_and_touches_only_some(spark, scratch):
    tables = Tables(spark, data_dir("sf0.01"))
    day = tables.default_day()
    landed = sorted(r.ingest_ts for r in tables.bid_log.where(F.col("dt") == day).select("ingest_ts").collect())
    since = landed[len(landed) * 97 // 100]
    fixed = repair.candidate_repair(spark, tables.folder, since=str(since), out=f"{scratch}/table")
    table = repair.CandidateTable(spark, f"{scratch}/table")
    full = jobs.build_candidate_set(spark, tables.folder)
    assert rows(table.read()) == rows(full)
    # People are returned exactly when an arriving, readable bid counts for them.
    late = jobs.resolved_activity(spark, tables.folder).select("agsid").distinct().count()
    assert 0 < fixed.count() < late and fixed.where("old_bidcount >= bidcount").count() == 0
    before = {r.agsid: r.old_bidcount for r in fixed.collect()}
    again = repair.candidate_repair(spark, tables.folder, since=str(since), out=f"{scratch}/table")
    assert {r.agsid for r in again.collect()} == set(before) and rows(table.read()) == rows(full)
    assert any(n == 0 for n in before.values()) and any(n > 0 for n in before.values())
