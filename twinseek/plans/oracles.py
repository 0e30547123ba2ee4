"""Reference SQL of the jobs, for DuckDB over the raw tables.

Each ``<job>.sql`` beside the job code states, in plain SQL over views named
after the raw tables (``bid_log``, ``conversion_log``, ``id_map_log``,
``audience_lines``, ``ua_rules``), what the job with default parameters
returns. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text (batch jobs and streaming jobs)."""
    found = sorted((_PACKAGE / "plans").glob("*.sql")) + sorted((_PACKAGE / "streaming").glob("*.sql"))
    return {p.stem: p.read_text() for p in found}
