"""Reading the source extract.

``SourceTables`` reads each of the twelve tables from a folder with its declared
schema (Parquet by default, or the extract's header CSV) and hands out
lazy DataFrames. Nothing is cleaned here: repeated rows, odd casing and orphan
keys reach the builders and the quality rules as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.schemas import SOURCE_DDL, SOURCE_TABLES, source_schema


def table_path(folder: str, name: str, fmt: str) -> str:
    ext = {"parquet": "parquet", "csv": "csv"}[fmt]
    return os.path.join(folder, f"{name}.{ext}")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One source table with its declared schema.

    A value that does not fit the declared type fails the read instead of turning into NULL. CSV files may quote
    fields that hold commas, quotes or line breaks; an empty field is NULL without quotes and empty text with them.
    """
    if fmt == "parquet":
        return spark.read.schema(source_schema(name)).parquet(table_path(folder, name, fmt))
    return typed_or_fail(read_table_strings(spark, folder, name), name)


#: Stands for NULL while a CSV file is parsed. It is a Unicode noncharacter, which no text contains, so empty text stays apart from NULL.
_NULL_MARK = "\uffff"


def read_table_strings(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A CSV source with every column read as text. Rows with too few or too many fields, and other headers than declared, fail the read.

    Fields may hold line breaks, so a file is read by one task: a large table should come as many files.
    """
    ddl = ", ".join(f"`{n}` string" for n in source_schema(name).fieldNames())
    options = {"header": True, "escape": '"', "multiLine": True, "nullValue": _NULL_MARK, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.schema(ddl).options(**options).csv(table_path(folder, name, "csv"))


def typed_or_fail(df: DataFrame, name: str) -> DataFrame:
    """Text columns as their declared types. Reading a value that its type can't hold exactly raises an error that names table, column and value."""

    def typed(column: str, kind: str) -> Column:
        text, value = F.col(column), F.expr(f"try_cast(`{column}` AS {kind})")
        if kind == "string":
            return text
        exact = value.isNotNull()
        if kind.startswith("decimal"):
            exact &= value == F.expr(f"try_cast(`{column}` AS decimal(38, 18))")
        if kind.startswith("timestamp"):
            exact &= text.rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$")
        message = F.concat(F.lit(f"{name}.{column} can't be read as {kind}: "), text)
        return F.when(text.isNull() | F.coalesce(exact, F.lit(False)), value).otherwise(F.raise_error(message))

    return df.select([typed(f.name, f.dataType.simpleString()).alias(f.name) for f in source_schema(name).fields])


def typed_from_strings(df: DataFrame, name: str) -> DataFrame:
    """Cast text columns to the declared types; a value that does not parse becomes NULL."""
    schema = source_schema(name)
    return df.select([F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name) for f in schema.fields])


def unparseable_values(df: DataFrame, name: str) -> DataFrame:
    """``(column, value)`` for every non-empty text value that does not parse as its declared type."""
    schema = source_schema(name)
    parts = [
        df.where(F.col(f.name).isNotNull() & F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").isNull())
        .select(F.lit(f.name).alias("column"), F.col(f.name).alias("value"))
        for f in schema.fields
        if f.dataType.simpleString() != "string"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Rows of a CSV file. One task reads a whole file, so its size must not grow with the table.
CSV_FILE_ROWS = 500_000


def write_csv_sources(tables: dict[str, DataFrame], folder: str) -> None:
    """Write source tables as header CSV, one folder per table with files of bounded length, in the form that ``read_table`` reads without loss."""
    options = {"maxRecordsPerFile": CSV_FILE_ROWS, "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name, df in tables.items():
        df.select([F.col(c).cast("string").alias(c) for c in df.columns]).write.options(**options).csv(table_path(folder, name, "csv"))


class SourceTables:
    """Lazy, schema-checked access to the source tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", tables: dict | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "SourceTables":
        """Wrap DataFrames built elsewhere (tests, other sources), cast to the declared schemas."""
        cast = {}
        for name, df in frames.items():
            schema = source_schema(name)
            cast[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return cls(spark, folder="", tables=cast)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in SOURCE_DDL:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_DDL:
            raise AttributeError(name)
        return self[name]

    def stored_bytes(self, name: str) -> int | None:
        """Bytes the table occupies in storage, or None for tables not read from files."""
        if not self.folder:
            return None
        return stored_bytes(self.spark, table_path(self.folder, name, self.fmt))

    def optional(self, name: str) -> DataFrame | None:
        """A table that the extract may lack, or None."""
        found = name in self._tables or bool(self.folder) and path_exists(self.spark, table_path(self.folder, name, self.fmt))
        return self[name] if found else None

    def names(self) -> tuple:
        return SOURCE_TABLES

    def delivered(self) -> dict[str, DataFrame]:
        """The source tables that the folder holds; a delivery may lack some."""
        return {name: self[name] for name in SOURCE_TABLES if path_exists(self.spark, table_path(self.folder, name, self.fmt))}

    def register_views(self, prefix: str = "") -> None:
        """Register every source table as a temporary view for ad-hoc SQL."""
        for name in SOURCE_TABLES:
            self[name].createOrReplaceTempView(prefix + name)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's metadata (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, computed in one Spark job.

    Each table contributes a one-row count; the union runs as a single job whose
    tasks scan the tables in parallel (Parquet answers counts from metadata).
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("one")) for name, df in tables.items()]
    counts = [
        p.groupBy("table_name").agg(F.count("*").alias("row_count")) for p in parts
    ]
    # Tables with no rows still need a row.
    spark = next(iter(tables.values())).sparkSession
    zero = spark.createDataFrame([(n, 0) for n in tables], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return (
        out.unionByName(zero)
        .groupBy("table_name")
        .agg(F.sum("row_count").cast("bigint").alias("row_count"))
    )
