"""One event hour: parsing hour keys and selecting an hour's readings.

An hour key is 'YYYYMMDDHH', 'YYYY-MM-DD-HH', or the hour before a trigger
instant in a zone (the scheduled summary runs for the previous local hour).
A key that names no real hour is rejected before any data is read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class HourKey:
    year: int
    month: int
    day: int
    hour: int

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.month, self.day, self.hour)

    @property
    def compact(self) -> str:
        return f"{self.year:04d}{self.month:02d}{self.day:02d}{self.hour:02d}"

    def parts(self) -> dict:
        """Partition values: year as int, the rest as two-digit strings."""
        return {"year": self.year, "month": f"{self.month:02d}", "day": f"{self.day:02d}", "hour": f"{self.hour:02d}"}

    def shifted(self, hours: int) -> "HourKey":
        return HourKey.of(self.start + timedelta(hours=hours))

    @staticmethod
    def of(moment: datetime) -> "HourKey":
        return HourKey(moment.year, moment.month, moment.day, moment.hour)


def parse_hour_key(key: str, compact_only: bool = False) -> HourKey:
    """Accepts 'YYYYMMDDHH' (and 'YYYY-MM-DD-HH' unless `compact_only`); anything else raises ValueError."""
    text = key.strip() if isinstance(key, str) else ""
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})(\d{2})", text)
    if not m and not compact_only:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})-(\d{2})", text)
    if not m:
        raise ValueError(f"not an hour key: {key!r}")
    year, month, day, hour = (int(g) for g in m.groups())
    try:
        datetime(year, month, day, hour)
    except ValueError as err:
        raise ValueError(f"not a real hour: {key!r}") from err
    return HourKey(year, month, day, hour)


def previous_hour(instant: datetime, zone: str = "Asia/Seoul") -> HourKey:
    """The hour before `instant`'s local hour in `zone` (a naive instant is taken as UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=ZoneInfo("UTC"))
    local = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None, minute=0, second=0, microsecond=0)
    return HourKey.of(local - timedelta(hours=1))


def select_hours(rows: DataFrame, keys: list[HourKey]) -> DataFrame:
    """Rows whose year, month, day and hour columns are those of one of `keys`; NULL times never match.

    All keys are looked up in one set. On a table partitioned by these columns
    Spark opens only the folders of the hours asked for.
    """
    hour = F.concat(F.lpad(F.col("year").cast("string"), 4, "0"), "month", "day", "hour")
    return rows.where(hour.isin(sorted({key.compact for key in keys})))
