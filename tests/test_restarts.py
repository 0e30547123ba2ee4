"""Stops and restarts: campaign stages, backfills, day merges and streams."""

import os

import pyspark.sql.functions as F
import pytest

from compare import data_dir, rows_of
from twinseek.config import RunConfig
from twinseek.plans import batch, history
from twinseek.plans.campaign import CampaignRun
from twinseek.plans.stages import StageExistsError
from twinseek.sources.tables import Tables
from twinseek.streaming import jobs as streams


def collect(df):
    return rows_of([tuple(r) for r in df.collect()], df.columns)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_resume_equals_uninterrupted_run(spark, tables, scratch):
    cfg = RunConfig(day=tables.default_day(), cid=tables.default_campaign())
    full = collect(CampaignRun(tables, cfg, f"{scratch}/full").run())
    stopped = CampaignRun(tables, cfg, f"{scratch}/stopped")
    stopped.run_training()
    stopped.run_model()
    # A stopped scoring stage leaves a partial attempt without a commit.
    partial = stopped.store.new_attempt("audience")
    stopped.inputs.candidate_set().limit(2).write.parquet(f"{partial}/ranked")
    assert stopped.completed() == {"training": True, "model": True, "audience": False, "published": False}
    resumed = CampaignRun(tables, cfg, f"{scratch}/stopped")
    assert collect(resumed.resume()) == full
    assert os.path.isdir(partial)


def test_existing_stage_output_is_not_overwritten(spark, tables, scratch):
    cfg = RunConfig(day=tables.default_day(), cid=tables.default_campaign())
    run = CampaignRun(tables, cfg, scratch)
    run.run_training()
    with pytest.raises(StageExistsError):
        run.run_training()
    first = collect(run.training())
    run.run_training(overwrite=True)
    assert collect(run.training()) == first


def test_backfill_resumes_after_a_stop(spark, tables, scratch):
    folder = data_dir("sf0.01")
    full = collect(batch.campaign_backfill_days(spark, folder, out=f"{scratch}/a"))
    days = tables.days()
    cid = tables.default_campaign()
    # Finish only the first day, as a backfill stopped after it would.
    CampaignRun(tables, RunConfig(day=days[0], cid=cid), f"{scratch}/b/{cid}/{days[0]}").run_training()
    resumed = collect(batch.campaign_backfill_days(spark, folder, out=f"{scratch}/b"))
    assert resumed == full and len({r[0] for r in full}) >= 2


def test_day_merges_are_idempotent_and_match_one_step(spark, scratch):
    folder = data_dir("sf0.01")
    merged = history.audience_upsert(spark, folder, out=f"{scratch}/aud")
    again = history.audience_upsert(spark, folder, out=f"{scratch}/aud")
    from twinseek.sources.textlogs import parse_audience_lines
    rows, _ = parse_audience_lines(Tables(spark, folder).audience_lines)
    assert collect(merged) == collect(again) == collect(history.audience_upsert_batch(rows))
    pairs = history.id_pair_history(spark, folder, out=f"{scratch}/pairs")
    assert collect(pairs) == collect(history.id_pair_history(spark, folder, out=f"{scratch}/pairs"))


def _split_by_ingest(spark, name, order, parts, target):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
    ranked = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(*order)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{target}/part-{b:03d}")
    return [f"{target}/part-{b:03d}" for b in range(1, parts + 1)]


def _stage(paths, folder):
    """Expose the first files to a watched folder (links, no copies)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(folder, os.path.basename(p) + "-" + f))


def test_stream_restart_matches_batch(spark, scratch):
    from twinseek.plans.oracles import oracle_queries
    from compare import duck, duck_rows
    parts = _split_by_ingest(spark, "bid_log", ["ingest_ts"], 6, f"{scratch}/parts")
    watched = f"{scratch}/watched"
    _stage(parts[:2], watched)
    out = f"{scratch}/stream"
    streams.stream_web_bid_activity(spark, None, out=out, source=watched, max_files=1)
    _stage(parts[2:], watched)
    result = streams.stream_web_bid_activity(spark, None, out=out, source=watched, max_files=2)
    want = duck_rows(duck(data_dir("sf0.01")), oracle_queries()["stream_web_bid_activity"])[1]
    assert collect(result) == want


def test_stream_publish_does_not_resend(spark, scratch):
    parts = _split_by_ingest(spark, "audience_lines", ["day", "cid", "line"], 3, f"{scratch}/parts")
    watched = f"{scratch}/watched"
    _stage(parts[:1], watched)
    out = f"{scratch}/pub"
    first = streams.stream_audience_publish(spark, None, out=out, source=watched, send_time="2025-06-07 00:00:00")
    n1 = first.count()
    _stage(parts[1:], watched)
    second = streams.stream_audience_publish(spark, None, out=out, source=watched, send_time="2025-06-07 00:00:00")
    delivered = spark.read.text(f"{out}/delivered/*").count()
    assert second.count() == delivered > n1 > 0


def test_day_by_day_merges_equal_one_step(spark, scratch):
    folder = data_dir("sf0.01")
    tables = Tables(spark, folder)
    from twinseek.sources.textlogs import parse_id_map
    pairs, _ = parse_id_map(tables.id_map_log)
    stepwise = history.MergedTable(spark, f"{scratch}/step")
    for day in sorted(r.day for r in tables.id_map_log.select("day").distinct().collect()):
        assert history.merge_snapshots(stepwise, pairs, [day]) == [day]
        assert history.merge_snapshots(stepwise, pairs, [day]) == []
    assert collect(stepwise.read()) == collect(history.id_pair_history(spark, folder, out=f"{scratch}/once"))


def test_stream_counts_rows_of_days_that_arrive_last(spark, scratch):
    from twinseek.plans.oracles import oracle_queries
    from compare import duck, duck_rows
    parts = _split_by_ingest(spark, "bid_log", [F.desc("dt"), "ingest_ts"], 5, f"{scratch}/parts")
    watched = f"{scratch}/watched"
    _stage(parts, watched)
    result = streams.stream_hourly_bid_counts(spark, None, out=f"{scratch}/s", source=watched, max_files=1)
    want = duck_rows(duck(data_dir("sf0.01")), oracle_queries()["stream_hourly_bid_counts"])[1]
    assert collect(result) == want


def test_stream_that_keeps_running_shows_new_files(spark, scratch):
    parts = _split_by_ingest(spark, "id_map_log", ["day", "line"], 2, f"{scratch}/parts")
    watched, out = f"{scratch}/watched", f"{scratch}/s"
    _stage(parts[:1], watched)
    before = set(spark.streams.active)
    streams.stream_id_pair_history(spark, None, out=out, source=watched, wait=False,
                                   trigger={"processingTime": "1 second"})
    queries = [q for q in spark.streams.active if q not in before]
    try:
        for query in queries:
            query.processAllAvailable()
        first = streams.current_table(spark, out, streams.PAIR_HISTORY).count()
        _stage(parts[1:], watched)
        for query in queries:
            query.processAllAvailable()
        table = streams.current_table(spark, out, streams.PAIR_HISTORY)
        assert len(queries) == 2 and table.count() > first > 0
        assert collect(table) == collect(history.id_pair_history(spark, data_dir("sf0.01"), out=f"{scratch}/once"))
    finally:
        for query in queries:
            query.stop()


def test_folder_sink_does_not_deliver_a_label_twice(spark, scratch):
    from twinseek.sources.sinks import FolderSink
    msgs = spark.createDataFrame([("m1",), ("m2",)], "message string")
    sink = FolderSink(scratch)
    sink.send(msgs, "batch-1")
    sink.send(msgs, "batch-1")
    assert spark.read.text(f"{scratch}/*").count() == 2


def test_compacted_update_log_keeps_the_answer(spark, scratch, monkeypatch):
    from twinseek.plans.oracles import oracle_queries
    from compare import duck, duck_rows
    monkeypatch.setattr(streams, "COMPACT_AFTER", 2)
    parts = _split_by_ingest(spark, "bid_log", ["ingest_ts"], 6, f"{scratch}/parts")
    watched = f"{scratch}/watched"
    _stage(parts[:3], watched)
    out = f"{scratch}/stream"
    streams.stream_web_bid_activity(spark, None, out=out, source=watched, max_files=1)
    _stage(parts[3:], watched)
    result = streams.stream_web_bid_activity(spark, None, out=out, source=watched, max_files=1)
    assert os.path.isdir(f"{out}/updates/snapshots")
    want = duck_rows(duck(data_dir("sf0.01")), oracle_queries()["stream_web_bid_activity"])[1]
    assert collect(result) == want
