"""Full loads of source database tables over JDBC, split into parallel primary-key ranges.

Each table is read with ``partitionColumn`` / ``lowerBound`` / ``upperBound`` /
``numPartitions``: Spark issues one range query per partition, and rows below the lower or
above the upper bound fall into the first or last range, so no row is lost or doubled at
the edges. The bounds come from one ``min``/``max`` query pushed down to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _query(spark: SparkSession, url: str, sql: str, props: dict) -> DataFrame:
    return spark.read.format("jdbc").options(url=url, query=sql, **props).load()


def list_tables(spark: SparkSession, url: str, schema_like: str = "%", table_like: str = "%", props: dict | None = None) -> list[tuple[str, str]]:
    """(schema, table) pairs matching the LIKE patterns, from the database's information schema."""
    sql = (
        "SELECT table_schema, table_name FROM information_schema.tables "
        f"WHERE table_schema LIKE '{schema_like}' AND table_name LIKE '{table_like}'"
    )
    return [(r[0], r[1]) for r in _query(spark, url, sql, props or {}).collect()]


def range_read(
    spark: SparkSession, url: str, table: str, key: str, partitions: int = 8, props: dict | None = None
) -> DataFrame:
    """One table read in ``partitions`` parallel ranges of ``key``."""
    props = props or {}
    bounds = _query(spark, url, f"SELECT min({key}) AS lo, max({key}) AS hi FROM {table}", props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, **props)
        .option("partitionColumn", key)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(max(2, partitions)))
        .load()
    )


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    keys: dict[str, str],
    schema_like: str = "%",
    table_like: str = "%",
    partitions: int = 8,
    props: dict | None = None,
) -> dict[str, DataFrame]:
    """Every matching table, each read by ranges of its primary key (``keys[table]``)."""
    out = {}
    for schema, table in list_tables(spark, url, schema_like, table_like, props):
        name = f"{schema}.{table}"
        key = keys.get(name) or keys.get(table)
        if key is None:
            out[name] = spark.read.format("jdbc").options(url=url, dbtable=name, **(props or {})).load()
        else:
            out[name] = range_read(spark, url, name, key, partitions, props)
    return out
