"""Reusable column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str) -> Column:
    """A ``timestamp`` literal for a wall-clock time in UTC, whatever the session zone."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def day_of_instant(col: Column) -> Column:
    """UTC calendar date of a ``timestamp``, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def has_hidden_segment(path: Column) -> Column:
    """True when a relative path has a segment starting with '_' or '.'.

    Such objects (``_tmp/`` uploads, ``.staging`` folders, ``_SUCCESS``
    markers) are not data files.
    """
    return path.rlike(r"(^|/)[_.]")


def first_folder(path: Column) -> Column:
    """Text before the first '/', or null for a top-level file."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1))


def normalized_priority(col: Column) -> Column:
    """Priority with leading/trailing spaces and tabs removed, upper-cased."""
    return F.upper(F.regexp_replace(col, r"^[ \t]+|[ \t]+$", ""))


# A plain decimal number: optional minus, digits, optional fraction.
_DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?$"


def decimal_text(col: Column, precision: int = 38, scale: int = 10) -> Column:
    """The text read as an exact decimal, null when it is not a plain decimal number."""
    return F.when(col.rlike(_DECIMAL_RE), col.cast(f"decimal({precision},{scale})"))


# An ISO calendar date at the start of a text: YYYY-MM-DD.
_DATE_PREFIX_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_day(ts_text: Column) -> Column:
    """Date written in the first ten characters of an ISO timestamp text, else null."""
    head = F.substring(ts_text, 1, 10)
    return F.when(ts_text.rlike(_DATE_PREFIX_RE), F.try_to_date(head, "yyyy-MM-dd"))


def iso_month(ts_text: Column) -> Column:
    """'YYYY-MM' of an ISO timestamp text that starts with a valid date, else null."""
    return F.when(iso_day(ts_text).isNotNull(), F.substring(ts_text, 1, 7))


def arrival_key(landed_at: str = "landed_at", file_path: str = "file_path",
                line_no: str = "line_no") -> Column:
    """Struct that orders records by arrival: landing time, then path, then line."""
    return F.struct(F.col(landed_at).alias("landed_at"), F.col(file_path).alias("file_path"),
                    F.col(line_no).alias("line_no"))


def wall_clock_micros(col: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC wall-clock time.

    Built from the value's own fields, so the session time zone (and its
    daylight-saving gaps and repeats) plays no part.
    """
    seconds = F.extract(F.lit("SECOND"), col)
    utc = F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                           F.minute(col), seconds, F.lit("UTC"))
    return F.unix_micros(utc)
