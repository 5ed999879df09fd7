"""Validation rules for applications, as native boolean expressions that are never NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's address pattern. It reads like "ends in .com or .net", but its
# last part is a character class with no end anchor: an address passes when
# some domain label is followed by one of c, o, m, n, e, t or |, so .org and
# trailing text pass while .biz, .info and upper case fail. The classes spell
# out "letter, digit or underscore in any script". Labels before the matching one
# are passed possessively, since a plain repeated group would use up the stack on a very long address.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.]+@(?:[\p{L}\p{N}_-]+\.(?![comnet|]))*+[\p{L}\p{N}_-]+\.[comnet|]"
# What the pattern was meant to say, for callers who want it.
STRICT_EMAIL_PATTERN = (r"^[\p{L}\p{N}_.]+@(?:[\p{L}\p{N}_-]+\.(?!(?:com|net)\z))*+"
                        r"[\p{L}\p{N}_-]+\.(?:com|net)\z")

# Applicants must be more than 18 completed years old on this fixed day.
ADULT_AS_OF = dt.date(2022, 1, 1)
ADULT_OVER_YEARS = 18

MOBILE_DIGITS = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_email(c, strict: bool = False) -> Column:
    pattern = STRICT_EMAIL_PATTERN if strict else EMAIL_PATTERN
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def is_valid_mobile(c, digits: int = MOBILE_DIGITS) -> Column:
    """The integer's decimal text (sign included, no leading zeros) has ``digits`` characters."""
    return F.coalesce(F.length(_col(c).cast("string")) == digits, F.lit(False))


def is_adult(c, as_of: dt.date = ADULT_AS_OF, over: int = ADULT_OVER_YEARS) -> Column:
    """Completed years on ``as_of`` exceed ``over``; an unknown birthday is not adult.

    "More than ``over`` years" means born on or before ``as_of`` minus
    ``over + 1`` years, a constant, so the test is one date comparison.
    """
    latest_birthday = F.add_months(F.lit(as_of), -12 * (over + 1))
    return F.coalesce(_col(c) <= latest_birthday, F.lit(False))


def has_name(c) -> Column:
    """The name, stripped of outer spaces, is neither NULL nor empty."""
    stripped = F.trim(_col(c))
    return F.coalesce(stripped.isNotNull() & (stripped != ""), F.lit(False))
