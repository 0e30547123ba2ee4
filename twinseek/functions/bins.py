"""Feature bins of the behaviour profile.

Count bins return doubles and ratio bins ints, as the model's training set
stores them. The bins are not monotone: the heaviest users fall back to 0.
Ratios use the raw counts, never their bins. Where a bin is undefined (a ratio
that is not positive, a count of 0, or a user-agent count of 8), it is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _small_or_band(n: Column, last_exact: int, band_hi: int | None, band_value: int,
                   rest: int | None) -> Column:
    """n itself for 1..last_exact, band_value up to band_hi, else ``rest``."""
    expr = F.when((n >= 1) & (n <= last_exact), n)
    if band_hi is not None:
        expr = expr.when((n > last_exact) & (n <= band_hi), F.lit(band_value))
    expr = expr.otherwise(F.lit(rest) if rest is not None else F.lit(None))
    return expr.cast("double")


def site_bin(sites: Column) -> Column:
    """sitenum: 1-5 itself, 6-13 gives 6, anything else 0."""
    return _small_or_band(sites, 5, 13, 6, 0)


def bid_bin(bids: Column) -> Column:
    """bidnum: 1-3 itself, 4-8 gives 4, anything else 0."""
    return _small_or_band(bids, 3, 8, 4, 0)


def ip_bin(ips: Column) -> Column:
    """ipnum: 1-6 itself, anything else 0."""
    return _small_or_band(ips, 6, None, 0, 0)


def hour_bin(hours: Column) -> Column:
    """hournum: 1-14 itself, 15-19 gives 15, 20 and more 16; null below 1."""
    return (F.when((hours >= 1) & (hours <= 14), hours)
            .when((hours >= 15) & (hours <= 19), F.lit(15))
            .when(hours >= 20, F.lit(16))
            .cast("double"))


def ua_bin(families: Column) -> Column:
    """uanum: 1-4 itself, 5-7 gives 5, 9 and more 6; 8 and values below 1 are null."""
    return (F.when((families >= 1) & (families <= 4), families)
            .when((families >= 5) & (families <= 7), F.lit(5))
            .when(families >= 9, F.lit(6))
            .cast("double"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; +infinity for a positive count over 0."""
    return (F.when(den == 0, F.when(num > 0, F.lit(float("inf"))))
            .otherwise(num.cast("double") / den.cast("double")))


def _upper_edges(r: Column, edges: list[float], top: int) -> Column:
    """Bin i for edges[i-1] < r <= edges[i]; ``top`` above the last; null at r <= 0."""
    expr = F.when(r <= 0, F.lit(None))
    for i, edge in enumerate(edges):
        expr = expr.when(r <= edge, F.lit(i))
    return expr.otherwise(F.lit(top)).cast("int")


def bid_hour_rate(bids: Column, hours: Column) -> Column:
    """bidhourrate of bids per active hour: (0,2] 0, (2,5] 1, (5,9] 2, (9,12] 3, (12,50] 4, above 5."""
    return _upper_edges(_ratio(bids, hours), [2.0, 5.0, 9.0, 12.0, 50.0], 5)


def site_hour_rate(sites: Column, hours: Column) -> Column:
    """sitehourrate of sites per active hour: (0,0.9) 0, [0.9,1.2] 1, (1.2,2] 2, above 3."""
    r = _ratio(sites, hours)
    return (F.when(r <= 0, F.lit(None))
            .when(r < 0.9, F.lit(0))
            .when(r <= 1.2, F.lit(1))
            .when(r <= 2.0, F.lit(2))
            .otherwise(F.lit(3))
            .cast("int"))


def bid_ip_rate(bids: Column, ips: Column) -> Column:
    """bidiprate of bids per IP: (0,12] 0, (12,36] 1, above (or no IP) 2."""
    return _upper_edges(_ratio(bids, ips), [12.0, 36.0], 2)


def site_ip_rate(sites: Column, ips: Column) -> Column:
    """siteiprate of sites per IP: (0,1] 0, (1,2] 1, (2,3] 2, (3,4] 3, (4,7] 4, above (or no IP) 5."""
    return _upper_edges(_ratio(sites, ips), [1.0, 2.0, 3.0, 4.0, 7.0], 5)
