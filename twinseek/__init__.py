"""twinseek: audience expansion ("look-alike" targeting) on Spark DataFrames.

Given an advertiser's conversion log, a daily identity map between persons and
devices, and the web ad-bid log, the library builds behaviour profiles, trains a
one-hot Bernoulli naive Bayes model that separates a campaign's converters from a
sampled background, scores every active person of the day, tags the most
converter-like ones and delivers the tags as messages in waves.

Layout:

* ``sources``   -- readers for the raw tables and text logs, and the sinks.
* ``functions`` -- column expressions (hour parsing, bins, hashing, tags).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- the jobs users run: campaign stages, reports, backfills.
* ``streaming`` -- Structured Streaming versions of the ingest and publish jobs.
"""

from twinseek.config import RunConfig

__all__ = ["RunConfig"]
