"""Projections out of nested records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingField(AnalysisException, ValueError):
    """A path names a field that the schema lacks."""


def flatten_paths(df: DataFrame, paths: Sequence[str], sep: str = ".") -> DataFrame:
    """One column per dotted path of any depth, named by the full path.

    Names are matched exactly, also in case.  A path that the schema lacks is an error that names it.
    A null on the way gives null.
    """
    for path in paths:
        kind = df.schema
        for part in path.split(sep):
            if not isinstance(kind, StructType) or part not in kind.names:
                raise MissingField(f"the records have no field {path!r}")
            kind = kind[part].dataType
    return df.select(*[F.col(".".join(f"`{p}`" for p in path.split(sep))).alias(path) for path in paths])
