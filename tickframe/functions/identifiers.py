"""Identifier normalization: tickers and attribute names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact_ticker(symbol: Column | str) -> Column:
    """A ticker as used in file names and bar tables: lower case, no hyphens."""
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.lower(F.replace(c, F.lit("-"), F.lit("")))


def camel_to_snake(name: str) -> str:
    """``marketName`` to ``market_name``: ``_`` before each later capital, then lower case."""
    return (name[:1] + re.sub(r"([A-Z])", r"_\1", name[1:])).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level column with ``camel_to_snake``."""
    return df.toDF(*[camel_to_snake(c) for c in df.columns])
