"""Writing tables with their physical layout into a database.

Tables are tables of the session catalog, stored as Parquet. A full refresh
writes each replacement to a new version folder and points the table at it
once complete (catalog metadata only), so a failed job leaves the previous
table in place; an incremental load appends. No code here deletes or moves
files.

Layout: a table with a sort key is range-partitioned on it and sorted within
partitions, so its files hold disjoint, ordered key ranges and readers
filtering on the key skip files by their min/max statistics. Tables without
a sort key (staging) keep the even spread of their input.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import TableSpec
from starmart.session import fresh_location


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def new_database(spark: SparkSession, label: str) -> str:
    """A new database stored in a fresh folder below the shared work folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return create_database(spark, name, fresh_location(spark, label))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns of ``spec``, by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in spec.schema.fields])


def enforce(df: DataFrame, spec: TableSpec, lengths: bool = True) -> DataFrame:
    """Fail on the first row breaking a declared NOT NULL or length rule.

    The checks sit inside the written columns, so they run while the table
    is written and cost no extra pass.
    """
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        checked = None
        if f.name in spec.not_null:
            checked = F.when(c.isNull(), F.raise_error(
                F.lit(f"{spec.name}.{f.name} must not be NULL")))
        limit = spec.max_lengths.get(f.name)
        if limit is not None and lengths:
            cond = F.char_length(c) > limit
            msg = F.concat(F.lit(f"{spec.name}.{f.name} longer than {limit}: "), c)
            checked = (F.when(cond, F.raise_error(msg)) if checked is None
                       else checked.when(cond, F.raise_error(msg)))
        cols.append(c if checked is None else checked.otherwise(c).alias(f.name))
    return df.select(*cols)


def _ddl(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)


def create_tables(spark: SparkSession, database: str, specs) -> list[str]:
    """Create each table of ``specs`` that does not exist yet; keep the others."""
    for spec in specs:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, spec.name)} "
                  f"({_ddl(spec)}) USING parquet")
    return [spec.name for spec in specs]


def drop_tables(spark: SparkSession, database: str, specs) -> list[str]:
    """Drop each table of ``specs`` that exists; missing ones are fine."""
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, spec.name)}")
    return [spec.name for spec in specs]


def laid_out(df: DataFrame, spec: TableSpec) -> DataFrame:
    if not spec.sort_key:
        return df
    return df.repartitionByRange(*spec.sort_key).sortWithinPartitions(*spec.sort_key)


def database_location(spark: SparkSession, database: str) -> str:
    info = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
    return [r.info_value for r in info if r.info_name == "Location"][0].rstrip("/")


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def write_version(df: DataFrame, database: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` that nothing reads yet."""
    version = f"{database_location(df.sparkSession, database)}/{name}/v-{uuid.uuid4().hex}"
    df.write.format("parquet").save(version)
    return version


def replace_table(df: DataFrame, database: str, name: str) -> None:
    """Replace table ``name`` with ``df`` only once ``df`` is completely written.

    The rows are written to a new version folder below the table's folder in
    the database location; if that job fails (a bad record, a lost driver),
    the table still points at its previous version. Then the table is
    pointed at the new folder, a change of catalog metadata only, so no data
    is moved, which also keeps replacements cheap on object stores. Earlier
    versions stay on storage for the operator's retention policy.
    """
    switch_table(df, database, name, write_version(df, database, name))


def switch_table(df: DataFrame, database: str, name: str, version: str) -> None:
    """Point table ``name`` at a written version of ``df``."""
    spark = df.sparkSession
    target = qualified(database, name)
    if spark.catalog.tableExists(f"{database}.{name}") and \
            spark.table(target).schema == df.schema:
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {target}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        spark.sql(f"CREATE TABLE {target} ({_schema_ddl(df)}) USING parquet "
                  f"LOCATION '{version}'")


def write_table(df: DataFrame, database: str, spec: TableSpec, mode: str = "overwrite",
                already_laid_out: bool = False, name: str | None = None) -> DataFrame:
    """Write ``df`` as table ``spec`` (or ``name``) and return the stored table.

    Declared constraints are checked while writing. ``overwrite`` replaces
    the table through :func:`replace_table`; ``append`` adds rows to it.
    """
    out = enforce(conform(df, spec), spec)
    if not already_laid_out:
        out = laid_out(out, spec)
    target = qualified(database, name or spec.name)
    if mode == "overwrite":
        replace_table(out, database, name or spec.name)
    else:
        out.write.mode(mode).format("parquet").saveAsTable(target)
    return df.sparkSession.table(target)


def write_frame(df: DataFrame, database: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame with its own columns (quarantine and report tables)."""
    target = qualified(database, name)
    if mode == "overwrite":
        replace_table(df, database, name)
    else:
        df.write.mode(mode).format("parquet").saveAsTable(target)
    return df.sparkSession.table(target)


def table_row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, read from their files."""
    parts = [spark.table(qualified(database, n)).groupBy().count()
             .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count"))
             for n in names]
    return reduce(DataFrame.unionByName, parts)
