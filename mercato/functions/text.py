"""Text cleansing of staged values.

Staged text may carry stray double quotes and padding.  Cleaning removes every
double quote (inner ones too) and trims spaces at both ends; tabs and other
whitespace are kept, as they are content.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions._col import ColumnOrName, col


def clean_text(c: ColumnOrName) -> Column:
    """Remove every ``"`` and trim spaces at both ends (NULL stays NULL)."""
    return F.trim(F.replace(col(c), F.lit('"'), F.lit("")))


def clean_upper(c: ColumnOrName) -> Column:
    """Clean, then upper-case."""
    return F.upper(clean_text(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Clean, then turn the empty string into NULL."""
    return F.nullif(clean_text(c), F.lit(""))


def has_text(c: ColumnOrName) -> Column:
    """True when the cleaned text is neither NULL nor empty (never NULL)."""
    return blank_to_null(c).isNotNull()


def last_token(c: ColumnOrName, sep: str = ",") -> Column:
    """Part after the last ``sep`` (whole value if none), trimmed and upper-cased.

    Repairs values such as ``"city, brasil, rj"`` to ``RJ``.
    """
    return F.upper(F.trim(F.substring_index(clean_text(c), sep, -1)))


def fold_case(c: ColumnOrName) -> Column:
    """Code without quotes, trailing spaces and case; leading spaces are part of it."""
    return F.lower(F.rtrim(F.replace(col(c), F.lit('"'), F.lit(""))))


def composed(c: ColumnOrName) -> Column:
    """Unicode's composed form (NFC), so that equal-looking text is equal; Spark has no function for it."""

    @F.pandas_udf("string")
    def nfc(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return nfc(col(c))


def without_accents(c: ColumnOrName) -> Column:
    """Text without combining marks, also those that are part of a composed letter."""

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: "".join(x for x in unicodedata.normalize("NFD", t) if not unicodedata.category(x).startswith("M")), na_action="ignore"
        )

    return plain(col(c))
