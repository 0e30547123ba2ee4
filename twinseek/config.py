"""Run configuration shared by the campaign jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Feature columns in the order the model's vector uses them.
FEATURES = ("bidnum", "hourcount", "sitenum", "bidhourrate", "sitehourrate")

# Default audience sizes of the two delivery entry points.
AUDIENCE_SIZE = 600_000
AUDIENCE_SIZE_LARGE = 2_000_000

# Default share of non-converter identity pairs drawn as background.
NEGATIVE_FRACTION = 0.001

# Default seed of every repeatable hash draw (negative sample, waves).
SEED = 42

# Default number of delivery waves and the two publisher channels.
WAVES = 5
CHANNEL = "-1"
DEVICE_CHANNEL = "100"


def logical_clock(day: str) -> _dt.datetime:
    """The logical run time of day ``day``: midnight after it, when it is complete.

    Stamps default to this value so that rerunning a day reproduces its files
    byte for byte; pass an explicit clock to stamp the wall time instead.
    """
    return _dt.datetime.strptime(day, "%Y-%m-%d") + _dt.timedelta(days=1)


def run_stamp(clock: _dt.datetime) -> str:
    """Tag stamp ``yyMMddHHmm`` of a run clock."""
    return clock.strftime("%y%m%d%H%M")


def send_stamp(clock: _dt.datetime) -> str:
    """Message send time ``yyyy-MM-dd HH:mm:ss`` of a clock."""
    return clock.strftime("%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class RunConfig:
    """Everything that identifies and parameterises one campaign-day run.

    ``day`` and ``cid`` form the run key that names every stage output.
    ``run_time`` stamps the audience tags and ``send_time`` the messages; both
    default to the logical clock of ``day``.
    """

    day: str
    cid: str
    k: int = AUDIENCE_SIZE
    fraction: float = NEGATIVE_FRACTION
    seed: int = SEED
    waves: int = WAVES
    channel: str = CHANNEL
    dedupe_seeds: bool = False
    exclude_seeds: bool = False
    run_time: _dt.datetime | None = None
    send_time: _dt.datetime | None = None
    overwrite: bool = False
    features: tuple[str, ...] = field(default=FEATURES)

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def tag_stamp(self) -> str:
        return run_stamp(self.run_time or logical_clock(self.day))

    @property
    def send_stamp(self) -> str:
        return send_stamp(self.send_time or logical_clock(self.day))
