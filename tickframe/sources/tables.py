"""Typed access to the recorded tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading with the declared schema skips schema inference; selecting columns
right after the read lets Catalyst prune the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one recorded table with its declared schema, optionally projected."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """The result of a parameterized SQL query over the session's tables."""
    return spark.sql(query, args or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """A database table read in ``num_partitions`` parallel range slices of a
    numeric column, so no single connection pulls the whole table."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
