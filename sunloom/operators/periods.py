"""The date range of a run, as an inclusive range of whole UTC days."""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunloom.functions.times import DATE_PATTERN

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Period:
    """The UTC days from ``first_day`` to ``last_day``, inclusive."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise ValueError(
                f"start date {self.first_day} is after end date {self.last_day}"
            )

    @classmethod
    def parse(
        cls, start_date: str | None, end_date: str | None, today: date | None = None
    ) -> "Period":
        """Parse YYYY-MM-DD dates, defaulting to yesterday and today. A future date only logs a warning."""
        today = today or datetime.now(UTC).date()
        period = cls(
            _parse_day(start_date, today - timedelta(days=1)),
            _parse_day(end_date, today),
        )
        for name, day in (("start", period.first_day), ("end", period.last_day)):
            if day > today:
                log.warning(
                    "%s date %s is in the future, where nothing has been measured",
                    name,
                    day,
                )
        return period

    @property
    def label(self) -> str:
        """The period as it appears in folder names."""
        return f"{self.first_day}_{self.last_day}"

    def restrict(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter ``df`` to this period. The bounds are plain literals, which allows predicate pushdown."""
        start_ts = datetime.combine(self.first_day, time.min, UTC)
        end_ts = datetime.combine(self.last_day, time.max, UTC)
        return df.filter(col(time_column).between(start_ts, end_ts))


def _parse_day(text: str | None, default: date) -> date:
    if text is None:
        return default
    if not re.fullmatch(DATE_PATTERN, text, re.ASCII):
        raise ValueError(f"a date must be written YYYY-MM-DD, not {text!r}")
    return date.fromisoformat(text)
