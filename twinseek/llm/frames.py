"""Add columns computed from a text column, batch by batch, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

TextScan = Callable[[pa.Array], Sequence]

#: Texts that a scan gets at once, which bounds the memory of a Python worker.
SCAN_ROWS = 500


def annotate(docs: DataFrame, scan: TextScan, fields: Sequence[StructField],
             text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``fields``, computed by ``scan`` from the texts.

    ``scan`` gets the texts of up to ``SCAN_ROWS`` rows and returns one sequence per
    field. ``keep`` names the input columns to carry along (default: all). A kept
    column with the name of a new field is replaced, as ``withColumn`` does.
    """
    names = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    scanned = "scanned_text"
    while scanned in kept:
        scanned += "_"
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(scanned))
    schema = StructType([source.schema[c] for c in kept] + list(fields))

    def scan_batches(batches):
        target = to_arrow_schema(schema)
        for batch in (whole.slice(at, SCAN_ROWS) for whole in batches for at in range(0, whole.num_rows, SCAN_ROWS)):
            found = scan(batch.column(len(kept)))
            columns = [batch.column(i) for i in range(len(kept))]
            for values, field in zip(found, list(target)[len(kept):], strict=True):
                columns.append(values if isinstance(values, pa.Array) else pa.array(values, field.type))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return source.mapInArrow(scan_batches, schema)
