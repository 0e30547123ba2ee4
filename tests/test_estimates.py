"""Approximate answers against exact ones, within each estimate's tolerance."""

from collections import Counter

from pyspark.sql import functions as F

from compare import data_dir
from twinseek.plans import estimates, jobs
from twinseek.sources.bids import web_bids
from twinseek.sources.tables import Tables


def web(spark):
    return web_bids(Tables(spark, data_dir("sf0.01")).bid_log).where(F.col("aguserid") != "")


def test_daily_reach_within_five_percent(spark):
    exact = {(r.dt, r.source): r.n for r in web(spark).groupBy("dt", "source")
             .agg(F.count_distinct("aguserid").alias("n")).collect()}
    got = {(r.dt, r.source): r.reach for r in estimates.approx_daily_reach(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_site_reach_within_five_percent(spark):
    exact = {(r.dt, r.site): (r.n, r.b) for r in web(spark).groupBy("dt", "site")
             .agg(F.count_distinct("aguserid").alias("n"), F.count(F.lit(1)).alias("b")).collect()}
    got = {(r.dt, r.site): (r.reach, r.bids) for r in estimates.approx_site_reach(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for k, (n, b) in exact.items():
        assert abs(got[k][0] - n) <= 0.05 * n and got[k][1] == b


def test_hot_bidders_thresholds(spark):
    rows = web(spark).select("dt", "aguserid").collect()
    per_day = Counter(r.dt for r in rows)
    per_dev = Counter((r.dt, r.aguserid) for r in rows)
    got = {(r.dt, r.aguserid): r.est_bids for r in estimates.approx_hot_bidders(spark, data_dir("sf0.01")).collect()}
    for (day, dev), n in per_dev.items():
        share = n / per_day[day]
        if share >= 0.01:
            assert (day, dev) in got
        if share < 0.005:
            assert (day, dev) not in got
    for key, est in got.items():
        assert abs(est - per_dev[key]) <= 0.01 * per_dev[key]


def test_score_cut_window(spark):
    folder = data_dir("sf0.01")
    scores = [round(r.p0, 9) for r in jobs.score_candidates(spark, folder).collect()]
    row = estimates.approx_score_cut(spark, folder, k=100).collect()[0]
    n, k = len(scores), min(100, len(scores))
    assert row.at_or_below == sum(1 for s in scores if s <= row.cut)
    assert sum(1 for s in scores if s < row.cut) <= 1.01 * k and row.at_or_below >= 0.99 * k


def test_activity_quantiles_rank_window(spark):
    folder = data_dir("sf0.01")
    from twinseek.plans.batch import daily_candidate_backfill
    profiles = daily_candidate_backfill(spark, folder).collect()
    got = estimates.approx_activity_quantiles(spark, folder).collect()
    assert len(got) == 9 * len({p.day for p in profiles})
    for r in got:
        values = sorted(getattr(p, r.metric) for p in profiles if p.day == r.day)
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions, (r.day, r.metric, r.value)
        assert any(abs(pos - r.q * n) <= 0.01 * n + 1 for pos in positions)
