"""Jobs over a data folder, one function per job.

Every job takes ``(spark, folder)`` first, where ``folder`` holds the raw
tables (see ``twinseek.sources.tables.Tables``), and returns a DataFrame.
Optional keyword arguments set the run day (default: the latest day of the
bid log), the campaign (default: the campaign with the most conversion lines),
the sampling fraction and seed, and the output folder (default: a new folder
below ``spark.checkpoint.dir``). Jobs with side outputs (files, models,
deliveries) perform them before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import (
    AUDIENCE_SIZE,
    AUDIENCE_SIZE_LARGE,
    CHANNEL,
    DEVICE_CHANNEL,
    NEGATIVE_FRACTION,
    SEED,
    WAVES,
    RunConfig,
    logical_clock,
    send_stamp,
)
from twinseek.operators import cohorts
from twinseek.operators.model import ConverterModel, TrainingSetError, check_values, feature_distribution as _dist
from twinseek.operators.model import fit, model_table
from twinseek.operators.publish import messages, wave_counts as _wave_counts
from twinseek.operators.ranking import score_histogram
from twinseek.plans.campaign import STAGES, CampaignRun, DayInputs
from twinseek.session import fresh_dir
from twinseek.sources.bids import web_bids
from twinseek.sources.sinks import FolderSink, MessageSink, deliver_waves, delivery_label
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import id_pairs, parse_audience_lines, parse_conversions, parse_id_map


def _config(tables: Tables, day: str | None, cid: str | None, **kw) -> RunConfig:
    return RunConfig(day=day or tables.default_day(), cid=cid or tables.default_campaign(), **kw)


def _root(spark: SparkSession, out: str | None, cfg: RunConfig) -> str:
    base = out or fresh_dir(spark, "runs")
    return f"{base.rstrip('/')}/{cfg.cid}/{cfg.day}"


def _keep_aside(df: DataFrame, path: str | None) -> int | None:
    """Write set-aside rows to ``path`` (Parquet) and return how many there were."""
    if path is None:
        return None
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


# -- parsing and extraction -------------------------------------------------

def conversion_clean(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed conversion rows of every line; short lines go to ``quarantine``
    (default: a new folder below the shared root) with their hour and campaign."""
    rows, bad = parse_conversions(Tables(spark, folder).conversion_log)
    _keep_aside(bad, quarantine or fresh_dir(spark, "quarantine", "conversions"))
    return rows


def id_map_clean(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Distinct (day, agsid, aguserid) pairs of every snapshot; short lines go
    to ``quarantine`` with their day."""
    rows, bad = parse_id_map(Tables(spark, folder).id_map_log)
    _keep_aside(bad, quarantine or fresh_dir(spark, "quarantine", "id_map"))
    return rows


def web_bid_extract(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Identified web bids of one day, all traffic sources, repeats kept."""
    tables = Tables(spark, folder)
    return web_bids(tables.bid_log, day or tables.default_day())


def resolved_activity(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Each identified web bid of the day once per person its device maps to."""
    tables = Tables(spark, folder)
    day = day or tables.default_day()
    bids = web_bids(tables.bid_log, day).where(F.col("aguserid") != "")
    pairs = id_pairs(tables.id_map_log, day)
    return pairs.join(bids, "aguserid").select("agsid", "aguserid", "site", "time", "ip", "ua")


def negative_sample(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                    seed: int = SEED, fraction: float = NEGATIVE_FRACTION) -> DataFrame:
    """The repeatable background sample of non-converter pairs of a campaign day."""
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid)
    conv, _ = parse_conversions(tables.conversion_log)
    return cohorts.negative_sample(id_pairs(tables.id_map_log, cfg.day), conv, cfg.cid, seed, fraction)


# -- profiles and training sets ---------------------------------------------

def build_candidate_set(spark: SparkSession, folder: str, day: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Profiles of every person with identified web bids on the day. Bid rows
    with an unreadable time are written to ``quarantine`` and counted."""
    tables = Tables(spark, folder)
    inputs = DayInputs(tables, day or tables.default_day())
    n = _keep_aside(inputs.malformed_bids, quarantine or fresh_dir(spark, "quarantine", "bid_times"))
    if n:
        print(f"{n} bid rows of {inputs.day} have an unreadable time and were set aside")
    return inputs.candidate_set()


def _run(spark: SparkSession, folder: str, day: str | None, cid: str | None, out: str | None,
         **kw) -> CampaignRun:
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid, **kw)
    return CampaignRun(tables, cfg, _root(spark, out, cfg))


def build_training_set(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                       fraction: float = NEGATIVE_FRACTION, seed: int = SEED, out: str | None = None,
                       overwrite: bool = False, dedupe_seeds: bool = False) -> DataFrame:
    """Write and return the campaign day's training set (seeds label 1 weighted
    by their conversion lines, sampled background label 0)."""
    run = _run(spark, folder, day, cid, out, fraction=fraction, seed=seed, overwrite=overwrite,
               dedupe_seeds=dedupe_seeds)
    run.run_training()
    return run.training()


def build_training_set_deduped(spark: SparkSession, folder: str, day: str | None = None,
                               cid: str | None = None, fraction: float = NEGATIVE_FRACTION,
                               seed: int = SEED, out: str | None = None,
                               overwrite: bool = False) -> DataFrame:
    """Training set in which each seed's bids count once."""
    return build_training_set(spark, folder, day, cid, fraction, seed, out, overwrite, dedupe_seeds=True)


def training_set_check(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                       fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                       raise_on_failure: bool = True) -> DataFrame:
    """Distinct values of the label and each feature, and whether each check
    passes; raises ``TrainingSetError`` naming the failed checks unless
    ``raise_on_failure`` is False."""
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid, fraction=fraction, seed=seed)
    rows = check_values(DayInputs(tables, cfg.day).training_set(cfg)).collect()
    failed = [r.check for r in rows if not r.ok]
    if failed and raise_on_failure:
        raise TrainingSetError(failed, {r.check: int(r.values) for r in rows})
    return spark.createDataFrame([(r.check, int(r.values), bool(r.ok)) for r in rows],
                                 "check string, values bigint, ok boolean")


def feature_distribution(spark: SparkSession, folder: str, day: str | None = None,
                         cid: str | None = None, fraction: float = NEGATIVE_FRACTION,
                         seed: int = SEED) -> DataFrame:
    """Training rows per label and feature category."""
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid, fraction=fraction, seed=seed)
    return _dist(DayInputs(tables, cfg.day).training_set(cfg))


# -- model ------------------------------------------------------------------

def _trained(spark, folder, day, cid, out, **kw) -> CampaignRun:
    """The run with a fitted model; saved stages of the same parameters are reused."""
    run = _run(spark, folder, day, cid, out, **kw)
    if run.cfg.overwrite or not run.current("training"):
        run.run_training()
    if run.cfg.overwrite or not run.current("model"):
        run.run_model()
    return run


def train_converter_model(spark: SparkSession, folder: str, day: str | None = None,
                          cid: str | None = None, fraction: float = NEGATIVE_FRACTION,
                          seed: int = SEED, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit and save the campaign day's model; returns its parameters per
    (feature, category)."""
    run = _trained(spark, folder, day, cid, out, fraction=fraction, seed=seed, overwrite=overwrite)
    return model_table(run.model(), run.training())


def score_candidates(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                     fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                     out: str | None = None) -> DataFrame:
    """``(agsid, p0)`` of every candidate of the day under the saved model."""
    run = _trained(spark, folder, day, cid, out, fraction=fraction, seed=seed)
    return run.model().score(run.inputs.candidate_set())


def unseen_category_dropouts(spark: SparkSession, folder: str, day: str | None = None,
                             cid: str | None = None, fraction: float = NEGATIVE_FRACTION,
                             seed: int = SEED, out: str | None = None) -> DataFrame:
    """Candidates scoring leaves out, with the first unseen feature category."""
    run = _trained(spark, folder, day, cid, out, fraction=fraction, seed=seed)
    return run.model().unseen(run.inputs.candidate_set())


def score_ties(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
               fraction: float = NEGATIVE_FRACTION, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Candidates per distinct rounded score, with how many score lower."""
    return score_histogram(score_candidates(spark, folder, day, cid, fraction, seed, out))


def model_roundtrip(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                    fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                    out: str | None = None) -> DataFrame:
    """Fit, save, reload in a new session and score; equals ``score_candidates``."""
    run = _run(spark, folder, day, cid, out, fraction=fraction, seed=seed)
    if not run.current("training"):
        run.run_training()
    root = run.store.root.rstrip("/")
    fit(run.training(), run.cfg.features).save(f"{root}/encoder", f"{root}/classifier")
    fresh = spark.newSession()
    reloaded = ConverterModel.load(f"{root}/encoder", f"{root}/classifier", spark=fresh)
    return reloaded.score(DayInputs(Tables(fresh, folder), run.cfg.day).candidate_set())


def candidate_category_drift(spark: SparkSession, folder: str, day: str | None = None,
                             cid: str | None = None, fraction: float = NEGATIVE_FRACTION,
                             seed: int = SEED) -> DataFrame:
    """Per (feature, category): candidate and training rows, and whether the
    model never saw the category."""
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid, fraction=fraction, seed=seed)
    inputs = DayInputs(tables, cfg.day)
    cand = _dist(inputs.candidate_set().withColumn("label", F.lit(0)))
    train = _dist(inputs.training_set(cfg))
    c = cand.groupBy("feature", "category").agg(F.sum("rows").alias("candidates"))
    t = train.groupBy("feature", "category").agg(F.sum("rows").alias("training"))
    return (c.join(t, ["feature", "category"], "full")
            .select("feature", "category",
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("training", F.lit(0)).cast("bigint").alias("training"))
            .withColumn("unseen", F.col("training") == 0))


# -- audiences --------------------------------------------------------------

def predict_audience(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                     k: int = AUDIENCE_SIZE, fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                     run_time=None, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """The K most converter-like people of the day, tagged; writes the
    ``agsid,tag`` audience file."""
    run = _trained(spark, folder, day, cid, out, k=k, fraction=fraction, seed=seed,
                   run_time=run_time, overwrite=overwrite)
    run.run_audience()
    return run.audience()


def predict_audience_2m(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                        fraction: float = NEGATIVE_FRACTION, seed: int = SEED, run_time=None,
                        out: str | None = None, overwrite: bool = False) -> DataFrame:
    """The audience of the large delivery: the 2,000,000 most converter-like people."""
    return predict_audience(spark, folder, day, cid, AUDIENCE_SIZE_LARGE, fraction, seed, run_time,
                            out, overwrite)


def top_audience_excluding_seeds(spark: SparkSession, folder: str, day: str | None = None,
                                 cid: str | None = None, k: int = AUDIENCE_SIZE,
                                 fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                                 run_time=None, out: str | None = None) -> DataFrame:
    """The audience with the campaign's converters removed before ranking."""
    run = _trained(spark, folder, day, cid, out, k=k, fraction=fraction, seed=seed,
                   run_time=run_time, exclude_seeds=True)
    run.run_audience()
    return run.audience()


def audience_seed_share(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                        k: int = AUDIENCE_SIZE, fraction: float = NEGATIVE_FRACTION,
                        seed: int = SEED) -> DataFrame:
    """How much of the tagged audience already converted for the campaign."""
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid)
    audience = predict_audience(spark, folder, cfg.day, cfg.cid, k, fraction, seed)
    conv, _ = parse_conversions(tables.conversion_log)
    seeds = conv.where(F.col("cid_dir") == cfg.cid).select("agsid").distinct().withColumn("is_seed", F.lit(1))
    flagged = audience.join(seeds, "agsid", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("audience"),
        F.count("is_seed").alias("seeds"),
        F.count_if(F.col("is_seed").isNotNull() & (F.col("rank") <= 100)).alias("seeds_in_first_100"),
    ).select("audience", "seeds",
             F.when(F.col("audience") > 0, F.col("seeds") / F.col("audience")).alias("share"),
             "seeds_in_first_100")


# -- delivery ---------------------------------------------------------------

def staged_messages(tables: Tables, cid: str, day: str, channel: str = CHANNEL,
                    send_time: str | None = None, seed: int = SEED, waves: int = WAVES) -> DataFrame:
    """``(wave, message)`` of one staged audience file."""
    lines = tables.audience_lines.where((F.col("cid") == cid) & (F.col("day") == day))
    pairs, dropped = parse_audience_lines(lines)
    return messages(pairs, channel, send_time or send_stamp(logical_clock(day)), seed, waves)


def _staged_key(tables: Tables, cid: str | None, day: str | None) -> tuple[str, str]:
    if cid and day:
        return cid, day
    row = (tables.audience_lines.groupBy("cid", "day").count()
           .orderBy(F.desc("count"), "cid", "day").limit(1).collect())
    if not row:
        raise ValueError("there are no staged audience files")
    return cid or row[0].cid, day or row[0].day


def publish_audience_waves(spark: SparkSession, folder: str, cid: str | None = None, day: str | None = None,
                           channel: str = CHANNEL, send_time: str | None = None, seed: int = SEED,
                           waves: int = WAVES, sink: MessageSink | None = None,
                           between_waves: float | None = None, delivery: str | None = None) -> DataFrame:
    """Deliver one staged audience file in waves; returns ``(wave, message)``.

    Defaults: the largest staged file, and a folder sink below the shared root.
    Pass the same ``delivery`` ID again to retry a stopped delivery.
    """
    tables = Tables(spark, folder)
    cid, day = _staged_key(tables, cid, day)
    lines = tables.audience_lines.where((F.col("cid") == cid) & (F.col("day") == day))
    _, dropped = parse_audience_lines(lines)
    n_dropped = dropped.count()
    if n_dropped:
        print(f"{n_dropped} lines of {cid}/{day} do not have exactly two fields and were dropped")
    msgs = staged_messages(tables, cid, day, channel, send_time, seed, waves)
    deliver_waves(msgs, sink or FolderSink(fresh_dir(spark, "deliveries")), waves,
                  label=delivery_label(cid, day, channel, delivery=delivery), between_waves=between_waves)
    return msgs


def publish_device_tags(spark: SparkSession, folder: str, cid: str | None = None, day: str | None = None,
                        send_time: str | None = None, seed: int = SEED, waves: int = WAVES,
                        sink: MessageSink | None = None, delivery: str | None = None) -> DataFrame:
    """The second publisher: the same waves with channel 100."""
    return publish_audience_waves(spark, folder, cid, day, DEVICE_CHANNEL, send_time, seed, waves, sink, delivery=delivery)


def publish_audience_once(spark: SparkSession, folder: str, cid: str | None = None, day: str | None = None,
                          send_time: str | None = None, sink: MessageSink | None = None,
                          delivery: str | None = None) -> DataFrame:
    """Deliver a whole staged file in one send and report the count."""
    tables = Tables(spark, folder)
    cid, day = _staged_key(tables, cid, day)
    msgs = staged_messages(tables, cid, day, CHANNEL, send_time, SEED, 1)
    deliver_waves(msgs, sink or FolderSink(fresh_dir(spark, "deliveries")), 1,
                  label=delivery_label(cid, day, CHANNEL, delivery=delivery))
    return msgs.select("message")


def wave_counts(spark: SparkSession, folder: str, cid: str | None = None, day: str | None = None,
                seed: int = SEED, waves: int = WAVES) -> DataFrame:
    """Messages per delivery wave of one staged file, empty waves included."""
    tables = Tables(spark, folder)
    cid, day = _staged_key(tables, cid, day)
    return _wave_counts(staged_messages(tables, cid, day, CHANNEL, None, seed, waves), waves)


# -- whole runs -------------------------------------------------------------

def campaign_run(spark: SparkSession, folder: str, day: str | None = None, cid: str | None = None,
                 k: int = AUDIENCE_SIZE, fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                 run_time=None, send_time=None, out: str | None = None, overwrite: bool = False,
                 sink: MessageSink | None = None, between_waves: float | None = None) -> DataFrame:
    """Training set, model, audience file and wave delivery of one campaign
    day; returns the delivered ``(wave, message)`` rows."""
    tables = Tables(spark, folder)
    cfg = _config(tables, day, cid, k=k, fraction=fraction, seed=seed, run_time=run_time,
                  send_time=send_time, overwrite=overwrite)
    return CampaignRun(tables, cfg, _root(spark, out, cfg), sink, between_waves).run()


def campaign_stages(tables: Tables, root: str, day: str, cid: str, sink: MessageSink | None = None, **parameters) -> DataFrame:
    """The stages of a campaign day as separate runs, which share nothing but the files in ``root``.

    ``tables`` may be the logs in their original folders (``LogFolders``). Returns the
    delivered ``(wave, message)`` rows.
    """
    cfg = RunConfig(day=day, cid=cid, **parameters)
    for stage in STAGES:
        CampaignRun(tables, cfg, root, sink).run_stage(stage)
    return CampaignRun(tables, cfg, root, sink).messages()


def resume_campaign(spark: SparkSession, folder: str, root: str, day: str, cid: str,
                    k: int = AUDIENCE_SIZE, fraction: float = NEGATIVE_FRACTION, seed: int = SEED,
                    run_time=None, send_time=None, sink: MessageSink | None = None) -> DataFrame:
    """Resume the run whose stage outputs live in ``root`` from its first
    unfinished stage; returns the delivered ``(wave, message)`` rows."""
    tables = Tables(spark, folder)
    cfg = RunConfig(day=day, cid=cid, k=k, fraction=fraction, seed=seed, run_time=run_time,
                    send_time=send_time)
    return CampaignRun(tables, cfg, root, sink).resume()
