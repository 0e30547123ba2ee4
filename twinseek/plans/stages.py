"""Stage outputs with explicit commits.

Every stage of a campaign run writes into a fresh attempt folder and then
publishes it by writing a commit marker. A stage is complete exactly when it
has a commit; an attempt without one (a run stopped half-way) is ignored and
left untouched, and the next attempt replaces it logically. Nothing is ever
deleted, so a rerun can never remove outputs it did not make.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from twinseek.session import list_names, read_marker, write_marker


class StageExistsError(FileExistsError):
    """A stage already has a committed output and overwrite was not asked."""


@dataclass
class StageStore:
    """Committed stage outputs below ``root`` (one folder per stage)."""

    spark: SparkSession
    root: str

    def _commits(self, stage: str) -> str:
        return f"{self.root.rstrip('/')}/{stage}/_commits"

    def committed(self, stage: str) -> str | None:
        """The folder of the stage's latest committed attempt, or None."""
        names = [n for n in list_names(self.spark, self._commits(stage)) if not n.endswith(".tmp")]
        if not names:
            return None
        return read_marker(self.spark, f"{self._commits(stage)}/{max(names)}").split("\n")[0]

    def made_from(self, stage: str) -> list[str]:
        """What the latest commit says about the stage's input and parameters."""
        names = [n for n in list_names(self.spark, self._commits(stage)) if not n.endswith(".tmp")]
        return read_marker(self.spark, f"{self._commits(stage)}/{max(names)}").split("\n")[1:] if names else []

    def new_attempt(self, stage: str) -> str:
        return f"{self.root.rstrip('/')}/{stage}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def commit(self, stage: str, attempt: str, made_from: Sequence[str] = ()) -> None:
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_marker(self.spark, f"{self._commits(stage)}/{name}", "\n".join([attempt, *made_from]))

    def begin(self, stage: str, overwrite: bool) -> str:
        """A fresh attempt folder; refuses when the stage is committed unless
        ``overwrite``."""
        if not overwrite and self.committed(stage) is not None:
            raise StageExistsError(
                f"stage '{stage}' under {self.root} already has an output; pass overwrite=True to replace it")
        return self.new_attempt(stage)
