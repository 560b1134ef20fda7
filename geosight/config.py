"""Parameters shared by the jobs: the event window and storage locations."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The event ("LF") ran 2026-03-12 14:00:00 to 2026-03-16 20:00:00 UTC, both ends
# inclusive; the data covers 2026-03-01 00:00 to 2026-03-29 00:00 UTC.
EVENT_START = 1773324000
EVENT_END = 1773691200
OBSERVED_START = 1772323200
OBSERVED_END = 1774742400

EVENT = "LF"
NON_EVENT = "NE"
PERIODS = (EVENT, NON_EVENT)


@dataclass(frozen=True)
class EventWindow:
    """An inclusive event interval in epoch seconds plus the observed span.

    Periods are decided on ``expire_timestamp``: inside ``[start, end]`` is the
    event period, any other non-NULL expiry is the non-event period and a NULL
    expiry belongs to neither.
    """

    start: int = EVENT_START
    end: int = EVENT_END
    observed_start: int = OBSERVED_START
    observed_end: int = OBSERVED_END

    @property
    def event_hours(self) -> float:
        return (self.end - self.start) / 3600.0

    @property
    def non_event_hours(self) -> float:
        return (self.observed_end - self.observed_start) / 3600.0 - self.event_hours

    def occurrences(self, hour: int) -> tuple[float, float]:
        """How often the UTC hour of day ``hour`` comes by in the event, and in the rest of the observed span."""
        def seconds_until(t: int) -> int:
            day, second = divmod(t, 86400)
            return day * 3600 + min(max(second - hour * 3600, 0), 3600)

        event = (seconds_until(self.end) - seconds_until(self.start)) / 3600
        observed = (seconds_until(self.observed_end) - seconds_until(self.observed_start)) / 3600
        return event, observed - event


DEFAULT_WINDOW = EventWindow()


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it, and reliable
    checkpoints go there too.  When no checkpoint folder is configured and
    Spark runs in local mode, a private temporary folder is used; on a
    cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="geosight-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/geosight-{label}-{uuid.uuid4().hex[:12]}"
