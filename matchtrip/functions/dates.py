"""Date and time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'd MMM yyyy HH:mm': a date in three words, then hour and minute.
_KICKOFF = r"^(\S+ \S+ \S+) (\d{1,2}):(\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str) -> Column:
    """Date in ``fmt``; null when the text does not parse."""
    return F.try_to_date(_col(c), fmt)


def parse_kickoff(c: str | Column) -> Column:
    """Zone-less timestamp from ``d MMM yyyy HH:mm``; null for ``... TBC`` and
    anything else that does not parse.

    The date and the clock time are parsed separately and combined as a
    ``timestamp_ntz``, so no time-zone conversion (and no daylight-saving
    gap) can shift the wall-clock time.
    """
    col = _col(c)
    d = F.try_to_date(F.regexp_extract(col, _KICKOFF, 1), "d MMM yyyy")
    hour = F.regexp_extract(col, _KICKOFF, 2).try_cast("int")
    minute = F.regexp_extract(col, _KICKOFF, 3).try_cast("int")
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0))


def snapshot_date(file_name: str | Column) -> Column:
    """Snapshot day from a file name such as ``2024-04-26.retry.json``:
    the text up to the first dot as ``yyyy-MM-dd``, else null."""
    return F.try_to_date(F.substring_index(_col(file_name), ".", 1), "yyyy-MM-dd")


def observation_timestamp(c: str | Column) -> Column:
    """Observation time text ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` as ``timestamp_ntz``."""
    return _col(c).try_cast("timestamp_ntz")
