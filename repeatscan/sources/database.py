"""Read the source tables directly from the ordering database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from repeatscan.sources.schemas import SCHEMAS
from repeatscan.sources.tables import Sources, load_sources


def read_database(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = 16,
) -> Sources:
    """Read the twelve source tables over JDBC, partitioning each on its first column (an id).

    Lookback and candidate id range filters are pushed down to the database. Jobs scan a table more
    than once, so use a database snapshot that does not change during the run.

    Args:
        tables: Overrides for sources named differently in the database. Each is a table name or a
            parenthesized subquery with an alias, which can also rename columns.
        properties: JDBC options such as ``user`` and ``password``.
        connections: Maximum number of partitions read in parallel per table.
    """
    options = {"fetchsize": "10000", **(properties or {})}

    def read_jdbc_table(name: str) -> DataFrame:
        table = (tables or {}).get(name, name)
        partition_column = SCHEMAS[name].names[0]
        bounds_query = f"(SELECT min({partition_column}) AS lowest, max({partition_column}) AS highest FROM {table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            url, bounds_query, properties=options
        ).first()
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=connections,
            properties=options,
        )

    return load_sources(spark, read_jdbc_table)
