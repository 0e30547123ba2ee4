"""Jobs over many days or many campaigns at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import AUDIENCE_SIZE, CHANNEL, NEGATIVE_FRACTION, SEED, WAVES, RunConfig
from twinseek.config import logical_clock, send_stamp
from twinseek.operators import cohorts
from twinseek.operators.model import CHECKS, ConverterModel, TrainingSetError, category, fit, score_many
from twinseek.operators.ranking import group_cuts, rank_in_groups, rounded
from twinseek.operators.profile import profile, site_activity
from twinseek.operators.publish import messages
from twinseek.plans.campaign import CampaignRun, DayInputs
from twinseek.plans.daytable import DayTable, writing_session
from twinseek.session import fresh_dir, list_names, write_marker
from twinseek.sources.bids import scoring_rows, with_hour
from twinseek.sources.sinks import FolderSink, MessageSink, deliver_waves, delivery_label
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import parse_audience_lines, parse_conversions, parse_id_map


def _campaigns(conversions: DataFrame) -> list[str]:
    """Campaign folders with well-formed conversion rows (a small list)."""
    return [r.cid_dir for r in conversions.select("cid_dir").distinct().orderBy("cid_dir").collect()]


def daily_candidate_backfill(spark: SparkSession, folder: str, out: str | None = None,
                             days: list[str] | None = None) -> DataFrame:
    """Candidate profiles of every day, each against that day's identity map,
    in one job; stored by day, so rerunning some days replaces only those days."""
    tables = Tables(writing_session(spark), folder)
    rows = scoring_rows(tables.bid_log)
    pairs, _ = parse_id_map(tables.id_map_log)
    if days:
        rows, pairs = rows.where(F.col("dt").isin(days)), pairs.where(F.col("day").isin(days))
    activity = site_activity(rows.select(F.col("dt").alias("day"), "aguserid", "site", "hour"), ["day"])
    profiles = profile(pairs, activity, ["day", "agsid"], on=["day", "aguserid"]).select(
        "day", *cohorts.CANDIDATE_COLUMNS)
    table = DayTable(spark, out or fresh_dir(spark, "candidates"), "day")
    run_days = days or [r.dt for r in tables.bid_log.select("dt").distinct().collect()]
    table.write(profiles, run_days)
    return table.read(profiles.schema).select("day", *cohorts.CANDIDATE_COLUMNS)


def training_rows(tables: Tables, days: list[str] | None, campaigns: list[str] | None,
                  seed: int, fraction: float) -> tuple[DataFrame, list[str]]:
    """Training rows of several days and campaigns (default: all) from one join, and the campaigns."""
    conv, _ = parse_conversions(tables.conversion_log)
    campaigns = campaigns or _campaigns(conv)
    pairs, _ = parse_id_map(tables.id_map_log)
    bids = tables.bid_log if days is None else tables.bid_log.where(F.col("dt").isin(days))
    web = bids.where((F.col("app") == F.lit(False)) & F.col("aguserid").isNotNull()
                     & F.col("site").isNotNull() & F.col("time").isNotNull()
                     & F.col("ip").isNotNull() & F.col("browser").isNotNull())
    rows = with_hour(web).select(
        F.col("dt").alias("day"), "aguserid", "site", "hour")
    if days is not None:
        pairs = pairs.where(F.col("day").isin(days))
    training = cohorts.training_sets(pairs, conv, site_activity(rows, ["day"]), campaigns, seed,
                                     fraction, by=["day"])
    return training, campaigns


def all_campaign_training_sets(spark: SparkSession, folder: str, day: str | None = None,
                               seed: int = SEED, fraction: float = NEGATIVE_FRACTION,
                               out: str | None = None) -> DataFrame:
    """Training sets of every campaign with conversions for one day, from one
    shared bid scan and join; written as one Parquet folder per campaign."""
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    training, _ = training_rows(tables, [day], None, seed, fraction)
    training = training.drop("day")
    path = out or fresh_dir(spark, "training_sets")
    training.write.partitionBy("cid").parquet(f"{path}/day={day}")
    return spark.read.schema(training.schema).parquet(f"{path}/day={day}").select("cid", *cohorts.TRAINING_COLUMNS)


def trainable_campaign_days(spark: SparkSession, folder: str, seed: int = SEED,
                            fraction: float = NEGATIVE_FRACTION) -> DataFrame:
    """For every bid-log day and campaign: label counts and whether a model
    could be fitted, all days and campaigns in one job."""
    tables = Tables(spark, folder)
    training, campaigns = training_rows(tables, None, None, seed, fraction)
    stats = training.groupBy("day", "cid").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("negatives"),
        *[F.count_distinct(c).alias(f"n_{c}") for c in CHECKS])
    days = tables.bid_log.select(F.col("dt").alias("day")).distinct()
    grid = days.withColumn("cid", F.explode(F.array(*[F.lit(c) for c in campaigns])))
    ok = F.lit(True)
    for c in CHECKS:
        ok = ok & (F.coalesce(F.col(f"n_{c}"), F.lit(0)) >= 2)
    return (grid.join(stats, ["day", "cid"], "left")
            .select("day", "cid", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                    F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), ok.alias("ok")))


#: Campaign models that are fitted at the same time; each fit is a few small Spark jobs.
CONCURRENT_FITS = 4


def campaign_top_k(models: dict[str, ConverterModel], candidates: DataFrame, k: int, work: str) -> DataFrame:
    """``(cid, agsid, p0, rank)``: the ``k`` most converter-like candidates of every campaign.

    A score depends only on the binned features, and these allow a few thousand
    combinations. So candidates are counted per combination, combinations are scored
    per campaign, and each campaign's cut is found from them. Only then do people
    join in, and only those at or below a cut. ``candidates`` is read twice.
    """
    features = next(iter(models.values())).features
    # A combination with a null gets no score, as no model knows it.
    combination = [category(F.col(f)).alias(f) for f in features]
    combinations = candidates.select(*combination).groupBy(*features).agg(F.count(F.lit(1)).alias("_n"))
    combinations.write.parquet(f"{work}/combinations")
    combinations = candidates.sparkSession.read.parquet(f"{work}/combinations")
    score_many(models, combinations, [*features, "_n"]).write.parquet(f"{work}/scores")
    scores = candidates.sparkSession.read.parquet(f"{work}/scores")
    hist = scores.groupBy("cid", rounded(F.col("p0")).alias("_s")).agg(F.sum("_n").alias("_n"))
    wanted = (scores.join(group_cuts(hist, "cid", k), "cid").where(rounded(F.col("p0")) <= F.col("_cut"))
              .groupBy(*features).agg(F.collect_list(F.struct("cid", "p0")).alias("_campaigns")))
    kept = (candidates.select("agsid", *combination).join(wanted, list(features))
            .select("agsid", F.inline("_campaigns")))
    return rank_in_groups(kept, "cid", k, work=f"{work}/sorted")


def all_campaign_audiences(spark: SparkSession, folder: str, day: str | None = None,
                           k: int = AUDIENCE_SIZE, seed: int = SEED, fraction: float = NEGATIVE_FRACTION,
                           run_time=None, out: str | None = None, report=print) -> DataFrame:
    """Train, score and tag every campaign's audience of one day.

    The training sets come from one shared join and the candidate set is built
    once and stored. Each campaign fits its own model on its small training
    set, several at a time; every campaign's top K is then cut from one
    parallel sort (``campaign_top_k``). Campaigns whose training
    set fails a check are skipped and reported. Audience files are written
    one folder per campaign.
    """
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    root = out or fresh_dir(spark, "audiences")
    training, campaigns = training_rows(tables, [day], None, seed, fraction)
    training = training.drop("day")
    training.write.partitionBy("cid").parquet(f"{root}/training")
    stored = spark.read.schema(training.schema).parquet(f"{root}/training")
    DayInputs(tables, day).candidate_set().write.parquet(f"{root}/candidates")
    candidates = spark.read.parquet(f"{root}/candidates")
    checks = {(r.cid): r for r in stored.groupBy("cid").agg(
        *[F.count_distinct(c).alias(c) for c in CHECKS]).collect()}
    fitted = []
    for cid in campaigns:
        row = checks.get(cid)
        failed = [c for c in CHECKS if row is None or row[c] < 2]
        if failed:
            report(f"campaign {cid} skipped on {day}: checks {failed} failed")
            continue
        fitted.append(cid)

    def fit_one(cid: str) -> ConverterModel:
        model = fit(stored.where(F.col("cid") == cid).drop("cid"), check=False)
        model.save(f"{root}/models/{cid}/encoder", f"{root}/models/{cid}/classifier")
        return model

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        models = dict(zip(fitted, pool.map(fit_one, fitted)))
    schema = "cid string, agsid string, rank int, tag string"
    if not models:
        return spark.createDataFrame([], schema)
    stamp = RunConfig(day=day, cid="", run_time=run_time).tag_stamp
    tag = F.concat(F.lit("{X:MO!Y:LK!Z:01!C:"), F.col("cid"), F.lit(f"!V:1!T:{stamp}}}"))
    ranked = campaign_top_k(models, candidates, k, f"{root}/ranking").select("cid", "agsid", "rank", tag.alias("tag"))
    ranked.write.partitionBy("cid").parquet(f"{root}/ranked")
    result = spark.read.schema(schema).parquet(f"{root}/ranked").select("cid", "agsid", "rank", "tag")
    (result.select("cid", F.concat("agsid", F.lit(","), "tag").alias("value"))
     .write.partitionBy("cid").text(f"{root}/files/day={day}"))
    return result


def campaign_backfill_days(spark: SparkSession, folder: str, cid: str | None = None,
                           k: int = AUDIENCE_SIZE, seed: int = SEED, fraction: float = NEGATIVE_FRACTION,
                           run_time=None, out: str | None = None, report=print) -> DataFrame:
    """One campaign's daily cycle over every bid-log day in ascending order.

    Each finished day (trained and tagged, or found untrainable) gets a marker
    under ``out``; a restarted backfill skips those days and reuses their
    outputs, giving the same rows as an uninterrupted one.
    """
    tables = Tables(spark, folder)
    cid = cid or tables.default_campaign()
    root = (out or fresh_dir(spark, "backfills")).rstrip("/")
    finished = set(list_names(spark, f"{root}/_finished"))
    results = []
    for day in tables.days():
        run = CampaignRun(tables, RunConfig(day=day, cid=cid, k=k, seed=seed, fraction=fraction,
                                            run_time=run_time), f"{root}/{cid}/{day}")
        if day not in finished:
            done = run.completed()
            try:
                if not done["training"]:
                    run.run_training()
                if not done["model"]:
                    run.run_model()
                if not done["audience"]:
                    run.run_audience()
            except TrainingSetError as err:
                report(f"{cid} {day}: {err}")
            write_marker(spark, f"{root}/_finished/{day}", day)
        if run.completed()["audience"]:
            results.append(run.audience().withColumn("day", F.lit(day)))
    if not results:
        return spark.createDataFrame([], "day string, agsid string, rank int, tag string")
    out_df = results[0]
    for df in results[1:]:
        out_df = out_df.unionByName(df)
    return out_df.select("day", "agsid", "rank", "tag")


def publish_all_staged_audiences(spark: SparkSession, folder: str, channel: str = CHANNEL,
                                 send_time: str | None = None, seed: int = SEED, waves: int = WAVES,
                                 sink: MessageSink | None = None, report=print,
                                 delivery: str | None = None) -> DataFrame:
    """Deliver every staged audience file in waves in one job.

    Wave w of every file goes out together; per-file and per-wave counts come
    from one aggregation. The send time defaults to the logical clock of the
    latest staged day.
    """
    tables = Tables(spark, folder)
    rows, _ = parse_audience_lines(tables.audience_lines)
    if send_time is None:
        last = tables.audience_lines.agg(F.max("day").alias("d")).collect()[0].d
        send_time = send_stamp(logical_clock(last)) if last else ""
    msgs = messages(rows, channel, send_time, seed, waves, keep=("cid", "day"))
    per_file = msgs.groupBy("cid", "day", "wave").count().collect()
    for r in sorted(per_file, key=lambda r: (r.cid, r.day, r.wave)):
        report(f"{r.cid}/{r.day} wave {r.wave}: {r['count']} messages")
    deliver_waves(msgs, sink or FolderSink(fresh_dir(spark, "deliveries")), waves,
                  label=delivery_label("all-files", channel, delivery=delivery),
                  report=report)
    return msgs
