"""The campaign-day run: training set, model, scored audience, wave delivery.

Each stage reads its inputs from the committed outputs of the stages before
it, so any stage can run alone, and a stopped run resumes from its first
uncommitted stage with the same result as an uninterrupted one (all draws are
hash-based and all clocks are parameters).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import RunConfig
from twinseek.operators import cohorts
from twinseek.operators.model import ConverterModel, fit
from twinseek.operators.profile import site_activity
from twinseek.operators.publish import audience_text, messages, tag_audience
from twinseek.operators.ranking import top_k
from twinseek.plans.stages import StageStore
from twinseek.sources.bids import scoring_bids, training_bids
from twinseek.sources.sinks import DeliveryRecord, FolderSink, MessageSink, deliver_waves, delivery_label
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import id_pairs, parse_audience_lines, parse_conversions, parse_id_map

STAGES = ("training", "model", "audience", "published")


@dataclass(eq=False)
class DayInputs:
    """Lazy inputs of one day: identity pairs, conversions and bid activity."""

    tables: Tables
    day: str

    @property
    def pairs(self) -> DataFrame:
        return id_pairs(self.tables.id_map_log, self.day)

    @property
    def conversions(self) -> DataFrame:
        return parse_conversions(self.tables.conversion_log)[0]

    @property
    def conversion_quarantine(self) -> DataFrame:
        return parse_conversions(self.tables.conversion_log)[1]

    @property
    def id_map_quarantine(self) -> DataFrame:
        return parse_id_map(self.tables.id_map_log.where(F.col("day") == self.day))[1]

    @property
    def training_activity(self) -> DataFrame:
        return site_activity(training_bids(self.tables.bid_log, self.day))

    @property
    def scoring_activity(self) -> DataFrame:
        return site_activity(scoring_bids(self.tables.bid_log, self.day)[0])

    @property
    def malformed_bids(self) -> DataFrame:
        return scoring_bids(self.tables.bid_log, self.day)[1]

    def training_set(self, cfg: RunConfig) -> DataFrame:
        return cohorts.training_set(self.pairs, self.conversions, self.training_activity, cfg.cid,
                                    cfg.seed, cfg.fraction, cfg.dedupe_seeds)

    def candidate_set(self) -> DataFrame:
        return cohorts.candidate_set(self.pairs, self.scoring_activity)


def score_and_rank(model: ConverterModel, candidates: DataFrame, cfg: RunConfig,
                   seeds: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """``(agsid, rank, tag)`` of the K most converter-like candidates.

    With a ``work`` folder the scores are stored there first, so the
    candidate profiles are computed once for the histogram and the ranking.
    """
    spark = candidates.sparkSession
    scores = model.score(candidates)
    if cfg.exclude_seeds and seeds is not None:
        scores = scores.join(seeds, "agsid", "left_anti")
    if work is not None:
        scores.write.parquet(f"{work}/scores")
        scores = spark.read.parquet(f"{work}/scores")
    ranked = top_k(scores, cfg.k, work=None if work is None else f"{work}/sorted")
    return tag_audience(ranked, cfg.cid, cfg.tag_stamp)


class CampaignRun:
    """One campaign day whose stage outputs live in ``root``."""

    def __init__(self, tables: Tables, cfg: RunConfig, root: str,
                 sink: MessageSink | None = None, between_waves: float | Callable | None = None,
                 report: Callable[[str], None] = print):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.cfg = cfg
        self.store = StageStore(self.spark, root)
        self.inputs = DayInputs(tables, cfg.day)
        self.sink = sink or FolderSink(f"{root.rstrip('/')}/deliveries")
        self.between_waves = between_waves
        self.report = report

    # -- stage outputs ------------------------------------------------------

    def training(self) -> DataFrame:
        path = self.store.committed("training")
        if path is None:
            raise FileNotFoundError("no committed training set; run the 'training' stage first")
        return self.spark.read.parquet(path)

    def model(self) -> ConverterModel:
        path = self.store.committed("model")
        if path is None:
            raise FileNotFoundError("no committed model; run the 'model' stage first")
        return ConverterModel.load(f"{path}/encoder", f"{path}/classifier", self.cfg.features)

    def audience(self) -> DataFrame:
        """``(agsid, rank, tag)`` of the committed audience."""
        path = self.store.committed("audience")
        if path is None:
            raise FileNotFoundError("no committed audience; run the 'audience' stage first")
        return self.spark.read.parquet(f"{path}/ranked")

    def audience_file(self) -> str:
        path = self.store.committed("audience")
        if path is None:
            raise FileNotFoundError("no committed audience; run the 'audience' stage first")
        return f"{path}/text"

    def messages(self) -> DataFrame:
        """``(wave, message)`` of the committed audience file's lines."""
        lines = self.spark.read.text(self.audience_file()).withColumnRenamed("value", "line")
        pairs, _ = parse_audience_lines(lines)
        return messages(pairs, self.cfg.channel, self.cfg.send_stamp, self.cfg.seed, self.cfg.waves)

    # -- stages -------------------------------------------------------------

    def _made_from(self, stage: str) -> list[str]:
        """The saved output that a stage reads, and the parameters it depends on."""
        c = self.cfg
        parameters = {
            "training": (c.day, c.cid, c.fraction, c.seed, c.dedupe_seeds),
            "model": (c.features,),
            "audience": (c.k, c.exclude_seeds, c.tag_stamp),
            "published": (c.channel, c.send_stamp, c.seed, c.waves),
        }
        earlier = STAGES[:STAGES.index(stage)]
        return [(self.store.committed(earlier[-1]) or "") if earlier else "", repr(parameters[stage])]

    def current(self, stage: str) -> bool:
        """Whether the stage is saved, from the present input and parameters."""
        return self.store.committed(stage) is not None and self.store.made_from(stage) == self._made_from(stage)

    def _begin(self, stage: str, overwrite: bool | None) -> str:
        """A fresh attempt; a stage whose input was rebuilt may be replaced without asking."""
        rebuilt = self.store.made_from(stage)[:1] not in ([], self._made_from(stage)[:1])
        return self.store.begin(stage, rebuilt or self._ow(overwrite))

    def run_training(self, overwrite: bool | None = None) -> None:
        attempt = self._begin("training", overwrite)
        self.inputs.training_set(self.cfg).write.parquet(attempt)
        for name, lines in (("conversions", self.inputs.conversion_quarantine), ("id_map", self.inputs.id_map_quarantine)):
            aside = f"{self.store.root.rstrip('/')}/quarantine/{attempt.rsplit('/', 1)[-1]}/{name}"
            lines.write.parquet(aside)
            if n := self.spark.read.schema(lines.schema).parquet(aside).count():
                self.report(f"{n} malformed lines of {name} were set aside")
        self.store.commit("training", attempt, self._made_from("training"))

    def run_model(self, overwrite: bool | None = None) -> None:
        attempt = self._begin("model", overwrite)
        model = fit(self.training(), self.cfg.features)
        model.save(f"{attempt}/encoder", f"{attempt}/classifier")
        self.store.commit("model", attempt, self._made_from("model"))

    def run_audience(self, overwrite: bool | None = None) -> None:
        attempt = self._begin("audience", overwrite)
        seeds = None
        if self.cfg.exclude_seeds:
            seeds = (self.inputs.conversions.where(F.col("cid_dir") == self.cfg.cid)
                     .select("agsid").distinct())
        ranked = score_and_rank(self.model(), self.inputs.candidate_set(), self.cfg, seeds,
                                work=f"{attempt}/work")
        ranked.write.parquet(f"{attempt}/ranked")
        written = self.spark.read.parquet(f"{attempt}/ranked")
        audience_text(written).write.text(f"{attempt}/text")
        self.store.commit("audience", attempt, self._made_from("audience"))

    def run_publish(self, overwrite: bool | None = None) -> dict[int, int]:
        attempt = self._begin("published", overwrite)
        msgs = self.messages()
        # One ID until the delivery is committed, so a resumed one skips the waves already sent.
        source = [self.store.root, self.store.committed("published") or "", *self._made_from("published")]
        delivery = hashlib.sha256("\n".join(source).encode()).hexdigest()[:32]
        label = delivery_label(self.cfg.cid, self.cfg.day, self.cfg.channel, delivery=delivery)
        sizes = deliver_waves(msgs, self.sink, self.cfg.waves, label=label,
                              between_waves=self.between_waves, report=self.report,
                              record=DeliveryRecord(self.spark, f"{self.store.root.rstrip('/')}/delivered/{delivery}"))
        self.store.commit("published", attempt, self._made_from("published"))
        return sizes

    def _ow(self, overwrite: bool | None) -> bool:
        return self.cfg.overwrite if overwrite is None else overwrite

    # -- whole runs ---------------------------------------------------------

    def run(self, stages: tuple[str, ...] = STAGES) -> DataFrame:
        """Run the given stages in order; returns the run's ``(wave, message)``."""
        for stage in stages:
            self.run_stage(stage)
        return self.messages()

    def run_stage(self, stage: str) -> None:
        """One stage alone, from what the stages before it saved."""
        {"training": self.run_training, "model": self.run_model,
         "audience": self.run_audience, "published": self.run_publish}[stage]()

    def completed(self) -> dict[str, bool]:
        """Per stage, whether it and all stages before it are current."""
        done, so_far = {}, True
        for stage in STAGES:
            so_far = so_far and self.current(stage)
            done[stage] = so_far
        return done

    def resume(self) -> DataFrame:
        """Continue from the first stage without a current output.

        Committed stages before it are reused as they are; an uncommitted
        attempt of a stopped run is superseded by a new one.
        """
        done = self.completed()
        todo = [s for s in STAGES if not done[s]]
        if todo:
            self.run(STAGES[STAGES.index(todo[0]):])
        return self.messages()
