"""Helpers for publishing results as Spark catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillboard.sinks.snapshots import SnapshotTable, conform_to_schema
from tillboard.sources.schemas import to_ddl


def register_snapshot(snapshot: SnapshotTable, table_name: str) -> None:
    """Point an external catalog table at the latest version of an unpartitioned snapshot table.

    Changing a table's location is a single catalog update, so SQL readers switch between versions
    atomically.
    """
    location = snapshot.location()
    if location is None or snapshot.partition_by:
        raise ValueError("only a published snapshot without partitions can be exposed")
    spark = snapshot.spark
    quoted_location = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    sql_args = {"name": table_name}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(snapshot.schema)}) "
        f"USING parquet LOCATION {quoted_location}",
        sql_args,
    )
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {quoted_location}", sql_args)


def append_to_table(df: DataFrame, table_name: str) -> None:
    """Append rows to an existing catalog table.

    ``insertInto`` resolves columns by position, so they are validated and reordered first.
    """
    schema = dict(df.sparkSession.table(table_name).dtypes)
    conform_to_schema(df, schema, table_name).write.insertInto(table_name)
