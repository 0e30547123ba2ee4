"""What converters do differently, and whether tagged people go on to convert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import save_rows
from twinseek.sources.bids import scoring_rows, web_bids
from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import CONVERSION_TIME_FIELD, parse_audience_lines, parse_conversions, parse_id_map


def person_sites(tables: Tables) -> DataFrame:
    """Distinct ``(agsid, site)`` over all days, each day's bids with its own identity map.

    Bids are reduced to one row per day, device and site before they meet the map.
    """
    bids = web_bids(tables.bid_log).where(F.col("aguserid") != "").select(F.col("dt").alias("day"), "aguserid", "site").distinct()
    pairs, _ = parse_id_map(tables.id_map_log)
    return pairs.join(bids, ["day", "aguserid"]).select("agsid", "site").distinct()


def converter_site_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and site, how much more often converters visit it than people at large.

    All campaigns are counted at once: every person carries the list of campaigns they
    converted for, and a visit counts for each of these and for everybody. The bids are
    joined once, however many campaigns there are.
    """
    tables = Tables(spark, folder)
    conversions, _ = parse_conversions(tables.conversion_log)
    campaigns = conversions.groupBy("agsid").agg(F.collect_set("cid_dir").alias("cids"))
    visits = save_rows(person_sites(tables).join(campaigns, "agsid", "left"))
    groups = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("cids", F.array().cast("array<string>")))).alias("cid")
    active = (visits.select("agsid", "cids").groupBy("agsid").agg(F.first("cids").alias("cids"))
              .select(groups).groupBy("cid").agg(F.count(F.lit(1)).alias("active")))
    counts = save_rows(visits.select("site", groups).groupBy("site", "cid").agg(F.count(F.lit(1)).alias("n")))
    people = counts.where("cid is null").select(F.col("site").alias("place"), F.col("n").alias("people"))
    converters = counts.where("cid is not null").select("cid", "site", F.col("n").alias("converters"))
    everybody = active.where("cid is null").first()
    return (converters.join(people, converters["site"].eqNullSafe(people["place"])).join(active, "cid")
            .select("cid", "site", "converters", "people",
                    ((F.col("converters") / F.col("active")) / (F.col("people") / F.lit(everybody["active"] if everybody else 1))).alias("lift")))


def candidate_people(tables: Tables) -> DataFrame:
    """Distinct ``(day, agsid)`` that have a candidate profile on the day."""
    devices = scoring_rows(tables.bid_log).where(F.col("hour").isNotNull()).select(F.col("dt").alias("day"), "aguserid").distinct()
    pairs, _ = parse_id_map(tables.id_map_log)
    return pairs.join(devices, ["day", "aguserid"]).select("day", "agsid").distinct()


def audience_conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged audience file, how many tagged people convert later, against the day's other candidates.

    People who had converted by the day of the file leave both groups. Only people who are
    tagged or who converted are looked at one by one; the rest of a day's candidates
    enter as a count, so they are never repeated per campaign.
    """
    tables = Tables(spark, folder)
    lines, _ = parse_audience_lines(tables.audience_lines)
    tagged = lines.where("agsid != ''").select("cid", "day", "agsid").distinct().withColumn("tagged", F.lit(True))
    tagged = save_rows(tagged)
    conversions, _ = parse_conversions(tables.conversion_log, converted_at=CONVERSION_TIME_FIELD)
    first = conversions.groupBy(F.col("cid_dir").alias("cid"), "agsid").agg(F.min(F.substring("converted_at", 1, 10)).alias("converted"))
    converters = tagged.select("cid", "day").distinct().join(first, "cid")
    candidates = save_rows(candidate_people(tables))
    people = (tagged.join(converters, ["cid", "day", "agsid"], "full")
              .join(candidates.withColumn("candidate", F.lit(True)), ["day", "agsid"], "left")
              .select("cid", "day", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("tagged", "candidate")],
                      F.coalesce(F.col("converted") <= F.col("day"), F.lit(False)).alias("earlier"),
                      F.coalesce(F.col("converted") > F.col("day"), F.lit(False)).alias("later")))
    files = people.groupBy("cid", "day").agg(
        F.count_if("tagged").alias("tagged"),
        F.count_if(F.expr("tagged and earlier")).alias("already"),
        F.count_if(F.expr("tagged and later")).alias("converted"),
        F.count_if(F.expr("candidate and (tagged or earlier)")).alias("left_out"),
        F.count_if(F.expr("candidate and not tagged and later")).alias("others_converted"))
    sizes = candidates.groupBy("day").agg(F.count(F.lit(1)).alias("candidates"))

    def share(part: str, whole: str):
        return F.expr(f"try_divide({part}, {whole})")

    return (files.join(sizes, "day", "left").withColumn("others", F.coalesce("candidates", F.lit(0)) - F.col("left_out"))
            .select("cid", "day", "tagged", "already", "converted", "others", "others_converted",
                    F.try_divide(share("converted", "tagged - already"), share("others_converted", "others")).alias("lift")))
