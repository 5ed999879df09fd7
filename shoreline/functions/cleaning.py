"""Cleaning rules for raw application fields, as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name affixes removed by ``split_name``: at most one leading title, then at
# most one trailing suffix, compared case-sensitively.
NAME_TITLES = ("Mr.", "Dr.", "Mrs.", "Ms.", "Miss")
NAME_SUFFIXES = ("MD", "DDS", "DVM", "PhD", "Jr.", "III", "II", "I")

# Birthday layouts, tried in this order; the first that reads the whole text
# as a real date wins, so day-first beats month-first when both are valid.
# Each entry is (shape the text must have, Spark datetime pattern).
BIRTH_DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)

# A mobile number after its spaces are deleted: an optional sign, then ASCII
# digits, where a single underscore may stand between two digits. The group is
# possessive, so a very long value does not use up the stack.
MOBILE_SHAPE = r"^[+-]?[0-9]+(?:_[0-9]+)*+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove outer U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c).cast("string"))


def normalize_mobile(c) -> Column:
    """Raw mobile text to a 32-bit integer, or NULL when it is not one.

    Every space is deleted; the rest must be a signed run of digits
    (underscores allowed between digits) that fits an ``int``. Leading
    zeros are lost, so ``01234567`` becomes 1234567.
    """
    compact = F.replace(_col(c), F.lit(" "), F.lit(""))
    digits = F.replace(compact, F.lit("_"), F.lit(""))
    return F.when(compact.rlike(MOBILE_SHAPE), digits.try_cast("int"))


def parse_birth_date(c, layouts: Sequence[tuple[str, str]] = BIRTH_DATE_LAYOUTS) -> Column:
    """First layout that reads the stripped text as a real calendar date, else NULL."""
    text = strip_spaces(c)
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, fmt))
                        for shape, fmt in layouts])


def format_compact_date(c) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(_col(c), "yyyyMMdd")


def name_tokens(c) -> Column:
    """Whitespace-separated tokens of a name (any Unicode whitespace, tabs included)."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(r"(?U)(\S+)"), 1)


def split_name(c, titles: Sequence[str] = NAME_TITLES,
               suffixes: Sequence[str] = NAME_SUFFIXES) -> tuple[Column, Column]:
    """``(first_name, last_name)`` after dropping one title and one suffix.

    The first remaining token is the first name; every later token, joined
    by one space, is the last name (NULL when there is none). NULL, blank
    and affix-only names give two NULLs.
    """
    tokens = name_tokens(c)
    no_title = F.when(F.get(tokens, 0).isin(*titles), F.slice(tokens, 2, 1 << 30)).otherwise(tokens)
    n = F.size(no_title)
    core = F.when((n > 0) & F.get(no_title, n - 1).isin(*suffixes),
                  F.slice(no_title, 1, F.greatest(n - 1, F.lit(0)))).otherwise(no_title)
    m = F.size(core)
    first = F.get(core, 0)
    last = F.when(m > 1, F.array_join(F.slice(core, 2, 1 << 30), " "))
    return first, last


def membership_id(last_name, birth_yyyymmdd) -> Column:
    """``<last name>_<first five hex digits of SHA-256(yyyyMMdd)>``; NULL if either part is NULL."""
    digest = F.substring(F.sha2(_col(birth_yyyymmdd), 256), 1, 5)
    return F.concat(_col(last_name), F.lit("_"), digest)
