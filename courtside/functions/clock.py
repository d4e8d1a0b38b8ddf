"""Clock and duration parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# "MM:SS" with one or more minute digits and seconds below 60.
PLAY_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])$"


def play_time_seconds(col: str = "play_time") -> Column:
    """Seconds of a "MM:SS" duration; any other text or NULL gives NULL."""
    c = F.col(col)
    minutes = F.regexp_extract(c, PLAY_TIME_PATTERN, 1).try_cast("long")
    seconds = F.regexp_extract(c, PLAY_TIME_PATTERN, 2).try_cast("long")
    return F.when(c.rlike(PLAY_TIME_PATTERN), minutes * 60 + seconds).cast("long")


def seconds_remaining(minute: str = "minute", second: str = "second") -> Column:
    """Clock of an event in seconds; the clock counts down within a period."""
    return (F.col(minute) * 60 + F.col(second)).cast("int")
