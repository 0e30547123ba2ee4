"""Deliveries into one sink, and stages chained over saved outputs."""

import os

import pytest
from pyspark.sql import functions as F

from twinseek.config import RunConfig
from twinseek.plans import jobs
from twinseek.plans.campaign import CampaignRun
from twinseek.plans.deliveries import resume_deliveries
from twinseek.sources.sinks import DeliveryRecord, FolderSink, MessageSink, deliver_waves
from twinseek.sources.tables import Tables


@pytest.fixture
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def sent(spark, root):
    return spark.read.option("recursiveFileLookup", "true").text(root).count()


def test_every_delivery_arrives_and_a_retry_adds_nothing(spark, folder, scratch):
    sink = FolderSink(scratch)
    size = jobs.publish_audience_waves(spark, folder, sink=sink).count()
    assert size and sent(spark, scratch) == size
    jobs.publish_device_tags(spark, folder, sink=sink)
    jobs.publish_audience_waves(spark, folder, send_time="2030-01-01 00:00:00", sink=sink, delivery="again")
    assert sent(spark, scratch) == 3 * size
    jobs.publish_audience_waves(spark, folder, send_time="2030-01-01 00:00:00", sink=sink, delivery="again")
    assert sent(spark, scratch) == 3 * size


def test_stage_jobs_reuse_saved_stages(spark, folder, scratch):
    jobs.build_training_set(spark, folder, out=scratch)
    jobs.train_converter_model(spark, folder, out=scratch)
    tables = Tables(spark, folder)
    roots = [d for d, names, _ in os.walk(scratch) if "training" in names and "model" in names]
    run = CampaignRun(tables, RunConfig(day=tables.default_day(), cid=tables.default_campaign()), roots[0])
    fitted = run.store.committed("model")
    assert jobs.score_candidates(spark, folder, out=scratch).count()
    assert jobs.predict_audience(spark, folder, out=scratch).count()
    assert run.store.committed("model") == fitted and run.current("audience")
    run.run_training(overwrite=True)
    assert run.completed() == {"training": True, "model": False, "audience": False, "published": False}
    run.resume()
    assert all(run.completed().values()) and run.store.committed("model") != fitted


class ForgetfulSink(MessageSink):
    """Takes every message again, like a topic; stops when it is to take ``stop_at`` sends in one go."""

    def __init__(self, stop_at=None):
        self.sent, self.stop_at = [], stop_at

    def send(self, msgs, label):
        if self.stop_at == len(self.sent):
            raise ConnectionError("the topic went away")
        self.sent.append(sorted(r.message for r in msgs.collect()))


def test_folder_sink_retries_only_until_a_folder_is_complete(spark, scratch):
    """An incomplete folder, as a killed write leaves it, then three tries of the same delivery."""
    os.makedirs(f"{scratch}/audience/wave=1")
    msgs = spark.createDataFrame([("hello",)], "message string")
    for _ in range(3):
        FolderSink(scratch).send(msgs, "audience/wave=1")
    FolderSink(scratch).send(msgs, "audience/wave=10")
    assert sent(spark, scratch) == 2


def test_each_finished_wave_is_sent_once_through_any_sink(spark, scratch):
    msgs = spark.range(40).select((F.col("id") % 5).cast("int").alias("wave"), F.col("id").cast("string").alias("message"))
    record = DeliveryRecord(spark, f"{scratch}/record")
    sink = ForgetfulSink(stop_at=3)
    with pytest.raises(ConnectionError):
        deliver_waves(msgs, sink, 5, "tags", record=record, report=lambda _: None)
    assert record.finished() == {"wave=0", "wave=1", "wave=2"}
    sink.stop_at = None
    for _ in range(2):
        assert deliver_waves(msgs, sink, 5, "tags", record=record, report=lambda _: None) == dict.fromkeys(range(5), 8)
    assert sorted(sum(sink.sent, [])) == sorted(str(i) for i in range(40)) and len(sink.sent) == 5


def test_campaign_delivery_resumes_with_the_first_unfinished_wave(spark, folder, scratch):
    tables = Tables(spark, folder)
    sink = ForgetfulSink(stop_at=2)
    run = CampaignRun(tables, RunConfig(day=tables.default_day(), cid=tables.default_campaign()), scratch, sink)
    with pytest.raises(ConnectionError):
        run.run()
    sink.stop_at = None
    expected = sorted(r.message for r in run.resume().collect())
    run.resume()
    assert len(sink.sent) == 5 and sorted(sum(sink.sent, [])) == expected
