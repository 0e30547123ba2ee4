"""Column expressions. All are native Spark SQL expressions (no Python UDFs)."""

from twinseek.functions.bins import (
    bid_bin,
    bid_hour_rate,
    bid_ip_rate,
    hour_bin,
    ip_bin,
    site_bin,
    site_hour_rate,
    site_ip_rate,
    ua_bin,
)
from twinseek.functions.hashing import hash32, hash_fraction_keep, hash_wave
from twinseek.functions.text import drop_trailing_empty_split, trim_control
from twinseek.functions.timeparse import hour_of_day, is_late
from twinseek.functions.tags import audience_tag, tag_message

__all__ = [
    "audience_tag",
    "bid_bin",
    "bid_hour_rate",
    "bid_ip_rate",
    "drop_trailing_empty_split",
    "hash32",
    "hash_fraction_keep",
    "hash_wave",
    "hour_bin",
    "hour_of_day",
    "ip_bin",
    "is_late",
    "site_bin",
    "site_hour_rate",
    "site_ip_rate",
    "tag_message",
    "trim_control",
    "ua_bin",
]
