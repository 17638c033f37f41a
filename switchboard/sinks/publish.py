"""Replacing a published table's rows in one step.

Readers of a published table must see either the previous rows or the new
ones, never a mix, and a failed publish must leave the previous rows.  Two
targets are supported:

* a catalog table stored as Parquet: the new rows are written to a fresh folder
  below the table's root and the table is re-pointed at it with a single
  ``ALTER TABLE ... SET LOCATION``, a metadata change that readers see whole;
* a database table over JDBC: the rows are loaded in parallel into a staging
  table, then moved into the target inside one database transaction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchboard.session import made_here


class PublishError(RuntimeError):
    """The new rows could not be published; the previous rows are still in place."""


def create_table(spark: SparkSession, table: str, schema: T.StructType, root: str) -> None:
    """Create the published ``table`` (Parquet, empty, stored below ``root``) unless it exists."""
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = f"{root.rstrip('/')}/v-initial"
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{location}'")


def _stage(df: DataFrame, table: str, root: str) -> str:
    """Write ``df`` to a new folder below ``root`` in ``table``'s column order; returns the folder."""
    target = df.sparkSession.table(table).schema
    got = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f.name for f in target.fields if got.get(f.name) != f.dataType]
    if wrong or len(got) != len(target.fields):
        raise PublishError(f"{table}: result columns do not match the table definition ({wrong})")
    location = made_here(f"{root.rstrip('/')}/v-{uuid.uuid4().hex}")
    try:
        df.select(*target.fieldNames()).write.mode("errorifexists").parquet(location)
    except Exception as exc:
        raise PublishError(f"{table}: writing the new rows failed; previous rows kept") from exc
    return location


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def _switch(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def publish_table(df: DataFrame, table: str, root: str) -> str:
    """Replace the rows of catalog ``table`` with ``df``; returns the new data folder.

    The table keeps its definition: ``df`` must have the table's column names and
    types, in any order.  The rows are written to a new folder below ``root``
    first, so nothing a reader can see changes until the final location switch.
    """
    location = _stage(df, table, root)
    _switch(df.sparkSession, table, location)
    return location


def publish_tables(spark: SparkSession, results: dict) -> dict:
    """Publish several results together: ``{table: (df, root)}``.

    Every result is written before any table is switched, and if a switch fails
    the tables switched before it get their previous rows back, so a failure
    leaves all the tables as they were.
    """
    staged = {table: _stage(df, table, root) for table, (df, root) in results.items()}
    before = {table: _location(spark, table) for table in staged}
    switched = []
    try:
        for table, location in staged.items():
            switched.append(table)
            _switch(spark, table, location)
    except Exception as exc:
        for table in switched:
            _switch(spark, table, before[table])
        raise PublishError(f"{', '.join(staged)}: switching to the new rows failed; previous rows kept") from exc
    return staged


def quoted(spark: SparkSession, url: str, name: str) -> str:
    """A column name in the quotes of the database behind ``url``, as Spark's own JDBC writes use them."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 staging: str | None = None) -> None:
    """Replace the rows of database ``table`` with ``df`` atomically for readers.

    The rows are written in parallel (one connection per partition) into a
    staging table; then, in a single transaction on one connection, the target
    is emptied and refilled from staging.  The target's definition is never
    changed, and if anything fails the transaction is rolled back.
    """
    publish_jdbc_tables(url, {table: df}, properties, {table: staging} if staging else None)


def publish_jdbc_tables(url: str, results: dict, properties: dict | None = None,
                        staging: dict | None = None) -> None:
    """Replace several database tables together: ``{table: df}``.

    Every result is first loaded into its own staging table (``<table>_staging``
    unless named in ``staging``); then one transaction empties and refills all
    the targets, so readers see either all the old rows or all the new ones.
    """
    if not results:
        return
    props = dict(properties or {})
    staging = {table: (staging or {}).get(table) or f"{table}_staging" for table in results}
    for table, df in results.items():
        try:
            (df.write.format("jdbc").options(url=url, dbtable=staging[table], **props)
             .option("truncate", "true").mode("overwrite").save())
        except Exception as exc:
            raise PublishError(f"{table}: loading the staging table failed; previous rows kept") from exc
    spark = next(iter(results.values())).sparkSession
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for key, value in props.items():
        info.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        for table, df in results.items():
            cols = ", ".join(quoted(spark, url, c) for c in df.columns)
            statement.executeUpdate(f"DELETE FROM {table}")
            statement.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging[table]}")
        conn.commit()
    except Exception as exc:
        conn.rollback()
        raise PublishError(f"{', '.join(results)}: moving rows from staging failed; previous rows kept") from exc
    finally:
        conn.close()
