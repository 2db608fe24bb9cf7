"""Time features, parsing and rendering as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

DAY_SECONDS = 86_400.0
YEAR_SECONDS = 365.2425 * DAY_SECONDS


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC as a double, fractions kept."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) / F.lit(1_000_000.0)


def cyclical_time_features(ts: Column | str) -> list[Column]:
    """Sine and cosine of the time of day and of the time of year."""
    s = epoch_seconds(ts)
    day = s * F.lit(2 * math.pi / DAY_SECONDS)
    year = s * F.lit(2 * math.pi / YEAR_SECONDS)
    return [
        F.sin(day).alias("day_sin"),
        F.cos(day).alias("day_cos"),
        F.sin(year).alias("year_sin"),
        F.cos(year).alias("year_cos"),
    ]


def polar_to_xy(magnitude: Column | str, degrees: Column | str, x_name: str, y_name: str) -> list[Column]:
    """Vector components of a magnitude and a direction in degrees."""
    m = F.col(magnitude) if isinstance(magnitude, str) else magnitude
    r = F.radians(F.col(degrees) if isinstance(degrees, str) else degrees)
    return [(m * F.cos(r)).alias(x_name), (m * F.sin(r)).alias(y_name)]


def format_times(df: DataFrame) -> DataFrame:
    """Render every date column as ``yyyy-MM-dd`` and every timestamp as
    ``yyyy-MM-dd HH:mm:ss`` (session zone, fractions dropped); nulls stay null."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DateType):
            out.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, TimestampType | TimestampNTZType):
            out.append(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
