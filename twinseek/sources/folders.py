"""The raw tables in their original folder layout.

Upstream systems file conversion lines as text in a folder per hour and campaign,
identity-map snapshots as text in a folder per day, and bid records as Parquet in
folders per traffic source and day. ``LogFolders`` opens them as the same tables that
``Tables`` reads, so every job runs on either.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.sources.tables import Tables

#: What a placeholder matches in a path; others match a whole folder name.
_FORMS = {"day": "[0-9]{4}-[0-9]{2}-[0-9]{2}", "hour": "[0-9]{10}"}


@dataclass(frozen=True)
class LogFolders(Tables):
    """Tables whose logs lie in folders below ``folder``.

    Each layout is a path with placeholders in braces, which become columns, and ``*`` for
    any further text. With ``day`` or ``cid`` set, only the folders of that day or campaign are
    listed and read. Other tables are read from ``<folder>/<name>.parquet``.
    """

    conversions: str = "conversions/{hour}/*/cid_{cid}"
    id_maps: str = "id_maps/{day}"
    bids: str = "bids/{source}/{day}*"
    day: str | None = None
    cid: str | None = None

    def _open(self, layout: str, form: str) -> DataFrame:
        """The files of a layout with a column per placeholder, taken from each file's path."""
        known = {"day": self.day, "cid": self.cid}
        names = re.findall(r"{(\w+)}", layout)
        path = re.sub(r"{(\w+)}", lambda m: known.get(m[1]) or "*", layout)
        pieces = re.split(r"({\w+}|\*)", "/" + layout.strip("/") + "/")
        pattern = "".join(f"({_FORMS.get(p[1:-1], '[^/]+')})" if p[:1] == "{" else "[^/]*" if p == "*" else re.escape(p) for p in pieces)
        rows = self.spark.read.format(form).load(f"{self.folder.rstrip('/')}/{path.strip('/')}")
        found = [(F.lit(known[n]) if known.get(n) else F.regexp_extract("_metadata.file_path", pattern, i)).alias(n)
                 for i, n in enumerate(names, 1)]
        return rows.select(*found, *[F.col(f"`{c}`") for c in rows.columns if c not in (*names, "dt")])

    def read(self, name: str) -> DataFrame:
        if name == "conversion_log":
            return self._open(self.conversions, "text").withColumnRenamed("value", "line")
        if name == "id_map_log":
            return self._open(self.id_maps, "text").withColumnRenamed("value", "line")
        if name == "bid_log":
            return self._open(self.bids, "parquet").withColumnRenamed("day", "dt")
        return super().read(name)
