"""Column expressions that clean the text fields of landed and exported tables.

Every function here takes and returns a ``Column`` so it stays inside Spark's
generated code; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number with an optional sign, as Python's int() reads a set count.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, new line, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (tabs and new lines too)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_name(c: Column | str) -> Column:
    """Upper-case a team name and drop every ASCII space.

    Other white space, such as the ideographic space, and the Unicode form of
    the text are left alone on purpose: only ASCII spacing is noise in the feeds.
    """
    return F.translate(F.upper(_col(c)), " ", "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; false for null."""
    return F.coalesce(strip_space(c).rlike(DECIMAL_PATTERN), F.lit(False))


def coerce_number(c: Column | str) -> Column:
    """Read a counter text as a double; unreadable or missing values become 0."""
    return F.when(is_decimal_text(c), strip_space(c).try_cast("double")).otherwise(F.lit(0.0))


def date_text(c: Column | str, trim: bool = False) -> Column:
    """The date part of a ``YYYY-MM-DD[ hh:mm:ss]`` text as a date.

    The text before the first space must be an ISO date, otherwise null.
    ``trim`` first drops surrounding white space, as request envelopes need.
    """
    s = strip_space(c) if trim else _col(c)
    head = F.substring_index(s, " ", 1)
    return F.when(head.rlike(ISO_DATE_PATTERN), head.try_cast("date"))


def game_number(c: Column | str) -> Column:
    """A game number text (``12``, ``12.0``, ``012``) as a bigint.

    The text is cut at the first '.', leading zeros are removed and an empty
    result means 0; anything that is not digits gives null.
    """
    head = F.substring_index(strip_space(c), ".", 1)
    digits = F.regexp_replace(head, "^0+", "")
    return (
        F.when(digits == "", F.lit(0).cast("bigint"))
        .when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))
    )


def season_text(c: Column | str) -> Column:
    """A season code text cut at '.' and left-padded with zeros to 3 characters.

    Longer codes are kept whole, since ``lpad`` would truncate them.
    """
    head = F.substring_index(strip_space(c), ".", 1)
    return F.when(F.length(head) < 3, F.lpad(head, 3, "0")).otherwise(head)


# Season codes count from the 2003-04 season: start year minus this offset.
SEASON_CODE_OFFSET = 2003


def season_start_year(d: Column | str) -> Column:
    """Calendar year in which the season of a game day began (seasons start on 1 August)."""
    return F.year(F.add_months(_col(d), -7))


def season_of_day(d: Column | str, code_offset: int = SEASON_CODE_OFFSET) -> Column:
    """Three-character season code of any game day, e.g. 2021-03-01 gives '017'."""
    return F.lpad((season_start_year(d) - code_offset).cast("string"), 3, "0")


def season_from_date(d: Column | str, first_year: int = 2020, last_year: int = 2025,
                     code_offset: int = SEASON_CODE_OFFSET) -> Column:
    """Season code of a game day, or null outside the known season range.

    A season starts on 1 August; start years 2020 to 2025 give codes 017 to 022.
    """
    return F.when(season_start_year(d).between(first_year, last_year), season_of_day(d, code_offset))


def request_season(d: Column | str, fallback: Column | str) -> Column:
    """Season code from the date, else the stored code padded to 3."""
    return F.coalesce(season_from_date(d), season_text(fallback))
