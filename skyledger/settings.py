"""Run configuration other than input and output paths."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

TIME_ZONE = "Asia/Shanghai"
HISTORY_START = date(2011, 1, 1)
FIRST_ARCHIVE_YEAR = 2012
LAST_ARCHIVE_YEAR = 2023


@dataclass(frozen=True)
class RunSettings:
    """Settings shared by all jobs.

    Attributes:
        today: the run date, which is the latest date to process. It is explicit so that runs are reproducible.
        time_zone: the time zone of the local timestamps stored in the tables.
        history_start: any date in the first month of a full daily backfill.
        first_archive_year, last_archive_year: the inclusive year range of the hourly archive.
        strict: fail on invalid input before anything is written, instead of quarantining it.
    """

    today: date
    time_zone: str = TIME_ZONE
    history_start: date = HISTORY_START
    first_archive_year: int = FIRST_ARCHIVE_YEAR
    last_archive_year: int = LAST_ARCHIVE_YEAR
    strict: bool = False

    def now(self) -> datetime:
        """Return the current time in ``time_zone`` as a naive datetime, for use as the insertion timestamp."""
        return datetime.now(ZoneInfo(self.time_zone)).replace(
            tzinfo=None, microsecond=0
        )
