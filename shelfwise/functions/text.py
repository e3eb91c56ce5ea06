"""Column expressions for raw dump text and catalog strings.

Everything here but ``title_key`` is a built-in Spark expression, so it runs
inside whole-stage code generation.  ``title_key`` needs Unicode
normalization and full case folding, which Spark does not provide; it is an
Arrow-batched pandas UDF over one column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# ASCII white space as Python's bytes.strip() and bytes.split() see it:
# space, tab, line feed, carriage return, vertical tab and form feed.
ASCII_WS = " \\t\\n\\r\\x0B\\f"
_WS_CLASS = f"[{ASCII_WS}]"


def clean_utf8(col: Column) -> Column:
    """Drop invalid UTF-8 bytes from a string (or binary cast to string).

    Valid values pass through untouched; in invalid ones every replacement
    character that repair inserts is removed again.
    """
    s = col.cast("string")
    return F.when(F.is_valid_utf8(s), s).otherwise(
        F.regexp_replace(F.make_valid_utf8(s), "\\x{FFFD}", ""))


def strip_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (tabs and CR included)."""
    return F.regexp_replace(col, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def ascii_tokens(stripped: Column) -> Column:
    """White-space tokens of an already stripped line; empty line -> []."""
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"{_WS_CLASS}+"))


def strict_int(token: Column, sql_type: str = "int") -> Column:
    """An optional sign and digits that fit the type, else NULL."""
    return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast(sql_type))


def ymd_date(token: Column) -> Column:
    """A calendar date written year-month-day, month and day of one or two
    digits; anything else, including impossible days, is NULL."""
    return F.when(token.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
                  F.try_to_date(token, "yyyy-M-d"))


def _fold(title: str | None) -> str | None:
    if title is None:
        return None
    decomposed = unicodedata.normalize("NFKD", title)
    no_marks = "".join(ch for ch in decomposed if unicodedata.category(ch)[0] != "M")
    return " ".join(no_marks.casefold().split())


@pandas_udf(StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """NFKD form without combining marks, fully case-folded, white space
    runs collapsed to one space and trimmed."""
    return titles.map(_fold)
