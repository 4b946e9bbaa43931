"""Text expressions: state cleaning, city folding and word splitting."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.session import ship_package

# Word characters: Unicode letters and decimal digits.  A word is a maximal run.
WORD_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def clean_state(col: Column | str) -> Column:
    """State code as upper case without surrounding blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def _fold_one(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def _fold_accents(values: pd.Series) -> pd.Series:
    return values.map(_fold_one, na_action="ignore")


def city_key(col: Column | str) -> Column:
    """City folded for matching: lower case, accents dropped, blanks collapsed.

    Accents are removed by Unicode decomposition and dropping combining marks,
    which Spark has no built-in for; the Arrow-batched helper does only that,
    and the blank handling runs on the JVM.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = _fold_accents(c)
    return F.trim(F.regexp_replace(folded, " +", " "))


def with_city_key(df: DataFrame, city_col: str, out_col: str = "city_key") -> DataFrame:
    """Add ``out_col`` computed once per distinct city value.

    Cities repeat across millions of rows but take few distinct values, so the
    Python helper runs over the distinct values only and the small mapping is
    joined back (broadcast by the adaptive planner from its measured size).
    """
    ship_package(df.sparkSession)
    mapping = df.select(city_col).where(F.col(city_col).isNotNull()).distinct()
    mapping = mapping.withColumn(out_col, city_key(city_col))
    return df.join(mapping, city_col, "left")


def words(col: Column | str) -> Column:
    """Array of lower-cased words: maximal runs of letters or digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(c), WORD_SEPARATORS), lambda w: w != "")
