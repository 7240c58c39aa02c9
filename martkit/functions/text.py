"""Text cleaning rules for the customer master and feed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed e-mail address: local part, '@', domain with a dot and a
# top-level part of at least two letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Birth-date text that means "no value" (compared case-insensitively).
BIRTH_DATE_NULL_TOKENS = ("", "n/a", "0000-00-00")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squash_ws(c) -> Column:
    """Trim and turn inner runs of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def empty_to_null(c) -> Column:
    return F.nullif(_col(c), F.lit(""))


def clean_lower(c) -> Column:
    """Trimmed, lower-cased text; empty text becomes NULL."""
    return empty_to_null(F.lower(strip_ws(c)))


def is_valid_email(c) -> Column:
    """True when the trimmed address is well formed; NULL stays NULL."""
    return strip_ws(c).rlike(EMAIL_PATTERN)


def normalize_phone(c) -> Column:
    """One international form '+7XXXXXXXXXX' for every layout of a phone number.

    Keeps the digits only; an 11-digit number starting with 8 gets the 8
    replaced by 7; the result is '+' and the digits when 11 digits starting
    with 7 remain, otherwise NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("8"),
                      F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)
    return F.when((F.length(national) == 11) & national.startswith("7"),
                  F.concat(F.lit("+"), national))


def birth_date_token(c) -> Column:
    """True when the trimmed raw text is a null token."""
    raw = F.lower(strip_ws(c))
    return raw.isin(*BIRTH_DATE_NULL_TOKENS)


def parse_birth_date(c) -> Column:
    """Parse 'yyyy-MM-dd' or 'dd.MM.yyyy'; impossible dates give NULL."""
    raw = strip_ws(c)
    return (F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
            .when(raw.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(raw, "dd.MM.yyyy")))


def clean_status(c, null_as: str | None = None) -> Column:
    """Trimmed, lower-cased status; NULL becomes ``null_as`` when given."""
    s = F.lower(strip_ws(c))
    return F.coalesce(s, F.lit(null_as)) if null_as is not None else s


def title_status(c) -> Column:
    """Trimmed status with the first letter upper-case and the rest lower-case."""
    s = strip_ws(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
