"""Date and timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Month(NamedTuple):
    """A calendar month, filtered as a date range to allow Parquet predicate pushdown."""

    year: int
    month: int

    @classmethod
    def parse(cls, label: str) -> Month:
        """Parse a label such as `2022-02`."""
        first_day = date.fromisoformat(f"{label}-01")
        return cls(first_day.year, first_day.month)

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        """The first day of the next month (exclusive upper bound)."""
        return date(self.year + self.month // 12, self.month % 12 + 1, 1)

    def holds(self, column: str) -> str:
        """Return a SQL predicate matching dates or `timestamp_ntz` values in this month."""
        return f"{column} >= DATE '{self.start}' AND {column} < DATE '{self.end}'"


def timestamp_ntz_or_now(timestamp: datetime | None) -> Column:
    """Return `timestamp` as a `timestamp_ntz`, or the current time if it is None."""
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_utc_timestamp_ntz(column: str) -> Column:
    """Convert a timestamp column to `timestamp_ntz` in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def month_label(column: Column | str) -> Column:
    """Format a date or `timestamp_ntz` as a month label such as `2022-02`."""
    return F.date_format(F.to_date(column), "yyyy-MM")


def month_start(column: Column | str) -> Column:
    """Return the first day of the month, which is cheaper to group by than its label."""
    return F.trunc(F.to_date(column), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp_ntz` values, truncating any fraction."""
    return (end - start).cast("bigint")


def truncate_to_second(column: str) -> Column:
    """Truncate a `timestamp_ntz` to whole seconds."""
    return F.expr(
        f"{column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}) % 1)"
    )


def epoch_hours(column: str) -> Column:
    """Convert a `timestamp_ntz` to whole hours since the Unix epoch."""
    return F.expr(f"unix_date(to_date({column})) * 24L + hour({column})")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from `start` to `end` inclusive, or no rows if either is null."""
    return F.explode(F.sequence(start, end))


def date_spine(spark: SparkSession, start: date, num_days: int) -> DataFrame:
    """Return `num_days` consecutive dates from `start` in a `date` column."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(day.alias("date"))
