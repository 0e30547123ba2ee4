"""Which ads, bought because of a campaign's tag, led to conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinseek.session import fresh_dir, save_rows
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import CONVERSION_TIME_FIELD, parse_conversions, parse_id_map

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def dated_conversions(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(cid, agsid, evid, converted_at)``, and the rows whose time cannot be read."""
    rows, _ = parse_conversions(tables.conversion_log, time=CONVERSION_TIME_FIELD)
    at = F.when(F.col("time").rlike(_TIME), F.expr("try_cast(time as timestamp_ntz)"))
    rows = rows.withColumn("converted_at", at)
    good = rows.where("converted_at is not null").select(F.col("cid_dir").alias("cid"), "agsid", "evid", "converted_at").distinct()
    return good, rows.where("converted_at is null").drop("converted_at")


def seen_ads(tables: Tables) -> DataFrame:
    """Distinct ``(cid, agsid, ad_id, file_day, shown_at)``: every person that ever held the ad's device saw it."""
    ads = tables.ad_log.where("aguserid != ''").select("cid", "aguserid", "ad_id", F.col("day").alias("file_day"), "shown_at").distinct()
    holders = parse_id_map(tables.id_map_log)[0].select("agsid", "aguserid").distinct()
    return ads.join(holders, "aguserid").drop("aguserid").distinct()


def credit_conversions(conversions: DataFrame, ads: DataFrame) -> DataFrame:
    """``conversions`` with the number of ads seen before, and the last of them.

    A person's ads and conversions are put in order of time and read once, so a person with
    many of both costs no more than their sum.
    """
    person = ["cid", "agsid"]
    # An ad counts once, when it was first shown; all its showings can be the last one.
    showings = ads.groupBy(*person, "ad_id").agg(F.array_sort(F.collect_set(F.struct("shown_at", "file_day"))).alias("shown"))
    shown = showings.select(*person, "ad_id", F.posexplode("shown").alias("nth", "one")).select(
        *person, F.col("one.shown_at").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("evid"),
        (F.col("nth") == 0).cast("int").alias("new"), F.struct("one.shown_at", "ad_id", "one.file_day").alias("ad"))
    bought = conversions.select(*person, F.col("converted_at").alias("at"), F.lit(1).alias("kind"), "evid", F.lit(0).alias("new"),
                                F.lit(None).cast(shown.schema["ad"].dataType).alias("ad"))
    so_far = Window.partitionBy(*person).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (shown.unionByName(bought)
            .select("*", F.sum("new").over(so_far).alias("ads"), F.max("ad").over(so_far).alias("last")).where("kind = 1")
            .select(*person, "evid", F.col("at").alias("converted_at"), "ads", "last.ad_id", "last.file_day", "last.shown_at"))


def conversion_attribution(spark: SparkSession, folder: str, quarantine: str | None = None, report=print) -> DataFrame:
    """Every conversion with the last ad that its person was shown for the campaign.

    Conversions without a readable time go to ``quarantine`` and are counted.
    """
    tables = Tables(spark, folder)
    conversions, bad = dated_conversions(tables)
    path = quarantine or fresh_dir(spark, "quarantine", "conversion_times")
    bad.write.parquet(path)
    if n := spark.read.schema(bad.schema).parquet(path).count():
        report(f"{n} conversions have no readable time and were set aside")
    return credit_conversions(conversions, seen_ads(tables))


def audience_file_return(spark: SparkSession, folder: str) -> DataFrame:
    """What each audience file brought: ads, people reached, cost, and the conversions credited to its ads."""
    tables = Tables(spark, folder)
    file = ["cid", "day"]
    ads = save_rows(seen_ads(tables))
    bought = tables.ad_log.distinct().groupBy(*file).agg(F.count(F.lit(1)).alias("ads"), F.sum("cost").alias("cost"))
    reached = (ads.select("cid", F.col("file_day").alias("day"), "agsid").distinct()
               .groupBy(*file).agg(F.count(F.lit(1)).alias("people")))
    credited = credit_conversions(dated_conversions(tables)[0], ads).where("ads > 0")
    led_to = (credited.groupBy("cid", F.col("file_day").alias("day"), "agsid").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*file).agg(F.sum("n").alias("conversions"), F.count(F.lit(1)).alias("converters")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("people", "cost", "conversions", "converters")]
    return (bought.join(reached, file, "left").join(led_to, file, "left").select(*file, "ads", *counts)
            .withColumn("cost_per_conversion", F.expr("try_divide(cost, conversions)")))
