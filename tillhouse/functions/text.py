"""Idempotent normalization of names, emails, phone numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    upper,
)

# Calling code that replaces the leading 0 of a national phone number.
DEFAULT_CALLING_CODE = "62"


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def tidy(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs and line breaks, trim the result, and replace empty strings with null."""
    return blank_to_null(trim(regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " ")))


def normalize_text(text: Column | str) -> Column:
    """Normalize whitespace and convert to lowercase for comparing labels and names."""
    return lower(tidy(text))


def clean_email(text: Column | str) -> Column:
    """Trim and lowercase an email. Return null unless it has one ``@`` between non-empty, whitespace-free parts."""
    address = regexp_extract(
        text, r"\A[ \t\r\n]*+([^ \t\r\n@]++@[^ \t\r\n@]++)[ \t\r\n]*+\z", 1
    )
    return lower(blank_to_null(address))


def clean_phone(text: Column | str, calling_code: str = DEFAULT_CALLING_CODE) -> Column:
    """Normalize a phone number to international format (``+`` and 10 to 15 digits), or return null if invalid."""
    prefixed_digits = concat(lit("+"), regexp_replace(text, "[^0-9]+", ""))
    return full_match_or_null(
        replace(prefixed_digits, lit("+0"), lit(f"+{calling_code}")), r"\+[0-9]{10,15}"
    )


def clean_loyalty_id(text: Column | str) -> Column:
    """Normalize whitespace in a loyalty ID and convert it to uppercase."""
    return upper(tidy(text))
