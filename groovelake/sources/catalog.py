"""Typed scans of a catalogue run and SQL access to its tables.

A run folder holds one Parquet table per catalogue table, as ``<run>/<table>.parquet`` (a file
or a folder of part files). Every scan applies the declared schema, so Catalyst prunes columns
and pushes filters into the Parquet reader, and the layout of a table never depends on what
the files happen to contain.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groovelake.schemas import CATALOGUE, WAREHOUSE
from groovelake.session import join_path


def table_path(run_dir: str, table: str) -> str:
    """Location of a table inside a run folder."""
    return join_path(run_dir, f"{table}.parquet")


def typed_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder under a declared schema."""
    return spark.read.schema(schema).parquet(path)


def is_missing_path(err: AnalysisException) -> bool:
    """True if Spark found nothing under a path; any other failure is not "no data yet"."""
    return err.getCondition() == "PATH_NOT_FOUND"


def has_table(spark: SparkSession, run_dir: str, table: str) -> bool:
    """Whether a run folder holds files of a table."""
    try:
        spark.read.schema("x int").parquet(table_path(run_dir, table))
    except AnalysisException as err:
        if is_missing_path(err):
            return False
        raise
    return True


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema the Parquet files themselves carry, columns of any part file included (reads footers only, no rows)."""
    return spark.read.option("mergeSchema", True).parquet(path).schema


class ColumnsMissingError(RuntimeError):
    """Raised when files to be ingested lack declared columns."""


def require_declared_columns(spark: SparkSession, run_dir: str, tables) -> None:
    """Fail unless the files of every table hold all its declared columns under their declared types.

    A typed scan would read a missing column as NULL, so a job that writes checks its input first."""
    wrong = []
    for table in tables:
        stored = {f.name: f.dataType for f in stored_schema(spark, table_path(run_dir, table)).fields}
        wrong += [f"{table}.{f.name}" for f in CATALOGUE[table].fields if stored.get(f.name) != f.dataType]
    if wrong:
        raise ColumnsMissingError(f"missing or of another type: {', '.join(wrong)}")


def load_table(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    """Scan one table of a run under its declared schema; a table without one keeps that of its files."""
    schema = CATALOGUE.get(table) or WAREHOUSE.get(table)
    path = table_path(run_dir, table)
    return typed_scan(spark, path, schema) if schema else spark.read.parquet(path)


class Catalogue:
    """Lazy, typed access to the tables of one run. Nothing is read until an action runs."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or (table not in CATALOGUE and table not in WAREHOUSE):
            raise AttributeError(table)
        return self.table(table)

    def table(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = load_table(self.spark, self.run_dir, table)
        return self._cache[table]


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register DataFrames as temporary views under stable names; repeatable, reads no rows."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def lake_sql(spark: SparkSession, run_dir: str, sql: str, tables=None) -> DataFrame:
    """Answer SQL over a run's tables, catalogue and warehouse, each registered as a view under its name.

    By default those that the run holds."""
    names = tables or [name for name in sorted({*CATALOGUE, *WAREHOUSE}) if has_table(spark, run_dir, name)]
    register_views({name: load_table(spark, run_dir, name) for name in names})
    return spark.sql(sql)
