"""Strict date and timestamp parsing, and UTC rendering of instants."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(col: Column | str) -> Column:
    """Text written exactly ``YYYY-MM-DD`` that names a real day -> DATE, else NULL.

    ``'2023-02-30'``, ``'20230105'``, ``'2024-1-5'`` and ``''`` become NULL; no
    error is raised whatever the session's ANSI setting.
    """
    c = _col(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_timestamp(col: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` read as a UTC instant -> TIMESTAMP, else NULL.

    The text is read with an explicit ``Z`` offset, so the session time zone
    does not change the instant.
    """
    c = _col(col)
    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def utc_text(ts: Column | str, fmt: str, session_tz: str) -> Column:
    """Render an instant as UTC text, whatever the session time zone.

    ``date_format`` renders in the session zone; shifting the instant by the
    session zone's offset first makes the rendering that of UTC.
    """
    c = _col(ts)
    if session_tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT", "ETC/GMT", "+00:00"):
        return F.date_format(c, fmt)
    return F.date_format(F.to_utc_timestamp(c, session_tz), fmt)
