"""Access to the raw input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tables:
    """The raw inputs, stored as Parquet tables ``<folder>/<name>.parquet``.

    * ``bid_log``        -- one row per web or app ad-bid record.
    * ``conversion_log`` -- one raw tab-separated conversion line per row, with
      its ``hour`` folder and ``cid`` (campaign) folder.
    * ``id_map_log``     -- one raw ``agsid TAB aguserid TAB kind`` line per row
      with the snapshot ``day``.
    * ``audience_lines`` -- staged ``agsid,tag`` audience lines per ``cid`` and ``day``.
    * ``delivery_log``   -- one row per batch of tag messages that the sink acknowledged.
    * ``ad_log``         -- one row per ad bought because a device carried a campaign's tag.
    * ``ua_rules``       -- user-agent family rules (priority, pattern, family).

    Every reader is lazy; filters and projections reach the Parquet scan.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def bid_log(self) -> DataFrame:
        return self.read("bid_log")

    @property
    def conversion_log(self) -> DataFrame:
        return self.read("conversion_log")

    @property
    def id_map_log(self) -> DataFrame:
        return self.read("id_map_log")

    @property
    def audience_lines(self) -> DataFrame:
        return self.read("audience_lines")

    @property
    def delivery_log(self) -> DataFrame:
        return self.read("delivery_log")

    @property
    def ad_log(self) -> DataFrame:
        return self.read("ad_log")

    @property
    def ua_rules(self) -> DataFrame:
        return self.read("ua_rules")

    def days(self) -> list[str]:
        """Distinct day folders of the bid log, ascending (a small list)."""
        rows = self.bid_log.select("dt").distinct().orderBy("dt").collect()
        return [r.dt for r in rows]

    def default_day(self) -> str:
        """The latest day of the bid log: the default run day."""
        row = self.bid_log.agg(F.max("dt").alias("d")).collect()[0]
        if row.d is None:
            raise ValueError("the bid log is empty")
        return row.d

    def default_campaign(self) -> str:
        """The campaign folder with the most conversion lines (ties: smallest)."""
        rows = (self.conversion_log.groupBy("cid").count()
                .orderBy(F.desc("count"), F.asc("cid")).limit(1).collect())
        if not rows:
            raise ValueError("the conversion log is empty")
        return rows[0].cid

    def campaigns(self) -> list[str]:
        """Campaign folders that have conversion lines, ascending (a small list)."""
        return [r.cid for r in self.conversion_log.select("cid").distinct().orderBy("cid").collect()]
