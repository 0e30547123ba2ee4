"""Site lift, conversion lift and model drift on hand-made tables with known answers."""

import pytest

from compare import data_dir, rows_of
from twinseek.plans import drift, jobs, lift
from twinseek.sources.tables import Tables


def conversion(cid, agsid, at):
    fields = [""] * 25
    fields[0], fields[1], fields[6], fields[11], fields[24] = cid, f" {at} 10:00:00", agsid, "e1", "pc"
    return "2025060100", cid, "\t".join(fields)


def bid(day, device, site, time="2025-06-02 10:00:00", app=False):
    return "s1", day, device, app, site, time, "10.0.0.1", "chrome", "ua"


@pytest.fixture
def folder(spark, scratch):
    days = ("2025-06-02", "2025-06-03")
    owners = [("a", "d1"), ("b", "d2"), ("c", "d3"), ("d", "d4"), ("e", "d5"), ("e", "")]
    tables = {
        "bid_log": ("source string, dt string, aguserid string, app boolean, site string, time string, ip string, browser string, ua string", [
            bid(days[0], "d1", "news"), bid(days[0], "d1", "news"), bid(days[1], "d1", "news"), bid(days[0], "d2", "news"),
            bid(days[1], "d3", None), bid(days[0], "d3", "news"), bid(days[0], "d4", "shop"), bid(days[0], "d1", "shop"),
            bid(days[0], "d5", "shop", app=True), bid(days[0], "d5", None, time="noon"), bid(days[0], "", "news"), bid(days[0], "d9", "news")]),
        "id_map_log": ("day string, line string", [(d, f"{p}\t{x}\tpc") for d in days for p, x in owners]),
        "conversion_log": ("hour string, cid string, line string", [
            conversion("7", "a", "2025-06-09"), conversion("7", "a", "2025-06-09"), conversion("7", "b", "2025-06-01"),
            conversion("7", "b", "2025-06-30"), conversion("7", "c", "2025-06-03"), conversion("8", "zz", "2025-06-03")]),
        "audience_lines": ("cid string, day string, line string", [
            ("7", days[0], "a,tag"), ("7", days[0], "a,tag"), ("7", days[0], "b,tag"), ("7", days[0], "zz,tag"), ("7", days[0], ",tag"),
            ("7", days[1], ",tag"), ("8", days[1], "a,tag")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_sites_of_converters(spark, folder):
    # Five people are active: a news and shop, b news, c news and null, d shop, e null; a, b, c converted for 7.
    found = lift.converter_site_lift(spark, folder).collect()
    expected = [("7", "news", 3, 3, (3 / 3) / (3 / 5)), ("7", "shop", 1, 2, (1 / 3) / (2 / 5)), ("7", None, 1, 2, (1 / 3) / (2 / 5))]
    assert rows_of(map(tuple, found), None) == rows_of(expected, None)


def test_conversions_after_tagging(spark, folder):
    # On the first day a, b, c and d are candidates (e has no readable time): b converted earlier, a and c later.
    # On the second day a and c are; for campaign 8 nobody among them converts.
    found = lift.audience_conversion_lift(spark, folder).collect()
    expected = [("7", "2025-06-02", 3, 1, 1, 2, 1, (1 / 2) / (1 / 2)), ("8", "2025-06-03", 1, 0, 0, 1, 0, None)]
    assert rows_of(map(tuple, found), None) == rows_of(expected, None)


def test_drift_follows_the_fitted_models(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    models = {}
    for day in tables.days():
        checks = jobs.training_set_check(spark, tables.folder, day=day, raise_on_failure=False).collect()
        if all(r.ok for r in checks):
            rows = jobs.train_converter_model(spark, tables.folder, day=day).collect()
            models[day] = {(r.feature, r.category): (r.theta_0, r.theta_1) for r in rows}
    assert len(models) > 1
    expected, days = [], sorted(models)
    for before, day in zip(days, days[1:]):
        for key in models[day].keys() | models[before].keys():
            expected.append((day, before, *key, *models[day].get(key, (None, None)), *models[before].get(key, (None, None))))
    found = drift.campaign_model_drift(spark, tables.folder).collect()
    assert rows_of((tuple(r)[:-1] for r in found), None) == rows_of(expected, None)
    assert all((r["shift"] is None) == (r.theta_0 is None or r.prev_theta_0 is None) for r in found)
