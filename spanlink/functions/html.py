"""HTML character references in knowledge-base titles.

Spark has no HTML5 unescape, and Commons Text differs from HTML5 on
``&apos;``, bare ``&amp`` and ``&#150;``, so titles are unescaped by
Python's ``html.unescape`` in a pandas UDF.  Callers apply it to the
distinct titles only, never per link row.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _unescape(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: None if t is None else html.unescape(t))


def display_title(c: Column) -> Column:
    """Underscores to spaces, then HTML references unescaped once."""
    return _unescape(F.translate(c, "_", " "))


def display_titles(titles: DataFrame, col: str = "entity") -> DataFrame:
    """Map each distinct stored title to its display form: ``entity, display``.

    Only titles containing ``&`` pass through Python; the rest only have
    their underscores replaced.
    """
    distinct = titles.select(col).distinct()
    plain = distinct.where(~F.col(col).contains("&")).select(col, F.translate(F.col(col), "_", " ").alias("display"))
    coded = distinct.where(F.col(col).contains("&")).select(col, display_title(F.col(col)).alias("display"))
    return plain.unionByName(coded)
