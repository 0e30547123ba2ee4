"""Readers of the raw tables and text logs, and the output sinks."""

from twinseek.sources.tables import Tables
from twinseek.sources.textlogs import (
    parse_audience_lines,
    parse_conversions,
    parse_id_map,
)
from twinseek.sources.bids import scoring_bids, training_bids, typed_bids, web_bids, with_hour

__all__ = [
    "Tables",
    "parse_audience_lines",
    "parse_conversions",
    "parse_id_map",
    "scoring_bids",
    "training_bids",
    "typed_bids",
    "web_bids",
    "with_hour",
]
