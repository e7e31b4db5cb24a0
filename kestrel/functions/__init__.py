"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters; a token is a maximal run of anything else.
WHITE_SPACE_CLASS = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                     r"\x{202F}\x{205F}\x{3000}")
TOKEN_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"
# White space stripped from line edges: the Unicode set plus the file, group, record and unit
# separators (U+001C-U+001F), which line-oriented text tools also treat as white space.
EDGE_SPACE_CLASS = WHITE_SPACE_CLASS + r"\x1C-\x1F"
EDGE_SPACE_PATTERN = f"^[{EDGE_SPACE_CLASS}]+|[{EDGE_SPACE_CLASS}]+\\z"

# An optional minus sign followed only by digits, with nothing around it.
INTEGER_TEXT = r"^-?[0-9]+\z"

# Stands behind a JSON text while it is parsed, to tell whether the parser read all of it.
JSON_END = "end of text"

# Time-of-day bins: (marker, two-character hours, label).
TIME_BINS = [
    ("A", ("00", "12", "01", "02", "03"), "MidNight_12AM_3AM"),
    ("A", ("04", "05", "06", "07"), "EarlyMorning_4AM_7AM"),
    ("A", ("08", "09", "10", "11"), "Morning_8AM_11AM"),
    ("P", ("12", "01", "02", "03"), "AfterNoon_12PM_3PM"),
    ("P", ("04", "05", "06", "07"), "Evening_4PM_7PM"),
    ("P", ("08", "09", "10", "11"), "Night_8PM_11PM"),
]

# Seasons by two-digit month: (months, label). Spring is lower case on purpose.
SEASONS = [
    (("03", "04", "05"), "spring"),
    (("06", "07", "08"), "Summer"),
    (("09", "10", "11"), "Fall"),
    (("12", "01", "02"), "Winter"),
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column, type_name: str = "int") -> Column:
    """``c`` as an integer when it is exactly an optional minus and digits within range, else NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def tokens(c: str | Column) -> Column:
    """Array of maximal runs of non-white-space characters; case and punctuation are kept.

    Splitting at white-space runs and dropping the empty pieces at the edges yields exactly the
    maximal non-white-space runs, in order, and is markedly cheaper than extracting every match.
    """
    return F.filter(F.split(col(c), f"[{WHITE_SPACE_CLASS}]+", -1), lambda t: t != "")


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space (``EDGE_SPACE_CLASS``)."""
    return F.regexp_replace(col(c), EDGE_SPACE_PATTERN, "")


def ends_with_year(c: str | Column, year: str = "2017") -> Column:
    """True when the text ends with ``year``, compared as stored."""
    return col(c).endswith(year)


def month_key(date_text: str | Column) -> Column:
    """``yyyyMM`` from ``MM/dd/yyyy`` text by position, even when the text is malformed."""
    d = col(date_text)
    return F.concat(F.substring(d, 7, 4), F.substring(d, 1, 2))


def time_marker(time_text: str | Column) -> Column:
    return F.upper(F.substring(col(time_text), -1, 1))


def time_hour_text(time_text: str | Column) -> Column:
    return F.substring(col(time_text), 1, 2)


def time_bin(time_text: str | Column) -> Column:
    """Label of the four-hour bin of ``HHMM[A|P]`` text; NULL when it has none."""
    hh, marker = time_hour_text(time_text), time_marker(time_text)
    out = None
    for mk, hours, label in TIME_BINS:
        cond = (marker == mk) & hh.isin(*hours)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def season(month: str | Column) -> Column:
    """Season label from characters 5-6 of a ``yyyyMM`` key; NULL for anything else."""
    mm = F.substring(col(month), 5, 2)
    out = None
    for months, label in SEASONS:
        out = F.when(mm.isin(*months), label) if out is None else out.when(mm.isin(*months), label)
    return out


def hour24(time_text: str | Column) -> Column:
    """24-hour clock hour of a binned time with valid minutes, else NULL."""
    t = col(time_text)
    valid = time_bin(t).isNotNull() & F.substring(t, 3, 2).rlike(r"^[0-5][0-9]\z")
    hh = time_hour_text(t).try_cast("int")
    return F.when(valid, F.pmod(hh, F.lit(12)) + F.when(time_marker(t) == "P", 12).otherwise(0))


def minute(time_text: str | Column) -> Column:
    t = col(time_text)
    valid = time_bin(t).isNotNull() & F.substring(t, 3, 2).rlike(r"^[0-5][0-9]\z")
    return F.when(valid, F.substring(t, 3, 2).try_cast("int"))


def with_json(df: DataFrame, text: str, into: str) -> DataFrame:
    """Adds ``text`` (UTF-8 bytes or a string) as a VARIANT if all of it is one JSON value, else NULL.

    Spark's parser ignores what follows a complete value. The text is therefore parsed as the
    first of two array elements; other text behind the value hides or displaces the second. Of a
    member that an object holds twice the last value counts, which is a setting of the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid = F.try_validate_utf8(F.col(text).cast("string"))
    parsed = df.withColumn("_parsed", F.try_parse_json(F.concat(F.lit("["), valid, F.lit(f',"{JSON_END}"]'))))
    whole = ((F.try_variant_get("_parsed", "$[1]", "string") == JSON_END)
             & F.try_variant_get("_parsed", "$[2]", "variant").isNull())
    return parsed.withColumn(into, F.when(whole, F.try_variant_get("_parsed", "$[0]", "variant"))).drop("_parsed")
