"""Default parameters for analyzing the February 2022 sales drop in Hamburg."""

from datetime import date, datetime, timezone
from typing import NamedTuple

from tillwind.functions.dates import Month


class Focus(NamedTuple):
    """The city and month to analyze. `country` is a name, not a code."""

    country: str
    city: str
    month: Month


FOCUS = Focus("Germany", "Hamburg", Month(2022, 2))

# Fixed timestamps make runs reproducible. Jobs that are given None use the current time.
BACKFILL_CLOCK = datetime(2022, 3, 7)
REFRESH_CLOCK = datetime(2022, 3, 14)
LATE_WEATHER_CLOCK = datetime(2022, 3, 18)

# Cutoff times for jobs that replay a recorded stage or feed over several runs.
LOADER_STOPPED_AT = datetime(2022, 3, 9, tzinfo=timezone.utc)
SUSPENDED_AT = datetime(2022, 3, 10, 12, tzinfo=timezone.utc)
REFRESHED_AT = datetime(2022, 3, 11, tzinfo=timezone.utc)
DAILY_REFRESHES = tuple(
    datetime(2022, 3, day, tzinfo=timezone.utc) for day in range(9, 14)
)

# Train/test split: models are trained on data before this date and evaluated on the rest.
TRAINING_END = date(2022, 2, 1)

STORM_WIND_MPH = 50
