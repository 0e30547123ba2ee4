"""Round trips: logs written as text files in their folder layout read back
to the same rows as the Parquet copies."""

import os

from compare import data_dir, rows_of
from twinseek.sources.tables import Tables
from twinseek.sources.textfiles import (
    audience_lines_from_text,
    conversion_log_from_text,
    id_map_log_from_text,
)


def write_text(lines_by_folder: dict, root: str) -> None:
    for folder, lines in lines_by_folder.items():
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, "part-00000"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def grouped(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r.line)
    return out


def collect(df, cols):
    return rows_of([tuple(r[c] for c in cols) for r in df.collect()], cols)


def test_conversion_and_id_map_text_round_trip(spark, scratch):
    tables = Tables(spark, data_dir("sf0.01"))
    # Lines holding a line break cannot round-trip through a text file.
    conv = [r for r in tables.conversion_log.collect() if "\n" not in r.line and "\r" not in r.line]
    write_text(grouped(conv, lambda r: f"{r.hour}/shop/cid_{r.cid}"), f"{scratch}/conv")
    got = conversion_log_from_text(spark, f"{scratch}/conv/*/shop/cid_*")
    want = rows_of([(r.hour, r.cid, r.line) for r in conv], None)
    assert collect(got, ["hour", "cid", "line"]) == want

    idm = [r for r in tables.id_map_log.collect() if "\n" not in r.line and "\r" not in r.line]
    write_text(grouped(idm, lambda r: r.day), f"{scratch}/idmap")
    got = id_map_log_from_text(spark, f"{scratch}/idmap/*")
    assert collect(got, ["day", "line"]) == rows_of([(r.day, r.line) for r in idm], None)


def test_audience_text_round_trip(spark, scratch):
    tables = Tables(spark, data_dir("sf0.01"))
    aud = [r for r in tables.audience_lines.collect() if "\n" not in r.line and "\r" not in r.line]
    write_text(grouped(aud, lambda r: f"{r.cid}/{r.day}"), f"{scratch}/aud")
    got = audience_lines_from_text(spark, f"{scratch}/aud/*/*")
    assert collect(got, ["cid", "day", "line"]) == rows_of([(r.cid, r.day, r.line) for r in aud], None)
