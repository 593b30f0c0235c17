"""Readers for the marketplace extracts (Parquet or headed CSV)."""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.sources.headers import csv_names, first_line, for_each_file, parquet_columns
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.sinks import file_system, job_folder, new_run_id


class MissingColumnError(ValueError):
    """A source file lacks a column the declared schema requires."""


def _bind(df: DataFrame, schema: StructType, where: str) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{where}: missing required column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract with its declared schema, from Parquet or else from headed CSV.

    The extract is ``<folder>/<name>.parquet`` or, where that doesn't exist,
    ``<folder>/<name>.csv``; each may be a file or a folder of files. Columns are
    bound by name: extra ones are ignored, and one that any file lacks is an error.
    Catalyst still prunes the scan to the columns a query uses.
    """
    parquet = table_path(folder, name)
    if is_csv(spark, folder, name):
        return read_csv_table(spark, csv_path(folder, name), name)
    declared = SCHEMAS[name]
    frame = spark.read.schema(declared).parquet(parquet)
    found = for_each_file(spark, frame, parquet_columns)
    for file, columns in found.items():
        if missing := [f for f in declared.fieldNames() if f not in columns]:
            raise MissingColumnError(f"{file}: missing required column(s) {missing}")
    if all(stored_as_declared(columns, declared) for columns in found.values()):
        return frame
    return _bind(spark.read.parquet(parquet), declared, name)


def csv_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.csv")


def is_csv(spark: SparkSession, folder: str, name: str) -> bool:
    path, fs = file_system(spark, table_path(folder, name))
    return not fs.exists(path) and fs.exists(file_system(spark, csv_path(folder, name))[0])


# How Parquet stores the declared types; other types are cast after reading.
STORED = {
    "string": "STRING",
    "int": "",
    "decimal(18,2)": "DECIMAL(18,2)",
    "timestamp_ntz": "TIMESTAMP(MICROS,false)",
}


def stored_as_declared(columns: dict[str, tuple[str, str]], declared: StructType) -> bool:
    """Whether a Parquet file's columns have the declared types."""
    return all(columns[f.name][1] == STORED[f.dataType.simpleString()] and (f.dataType.simpleString() != "int" or columns[f.name][0] == "int32") for f in declared)


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files of one extract, binding columns by header name.

    Files may differ in the order of their columns: those with equal headers
    are read together. Every column is first read as text and then cast to
    its declared type. Quoted fields may hold commas, doubled quotes and CR/LF
    line breaks (``multi_line``); an empty unquoted field is NULL while a
    quoted empty string stays an empty string. No Spark job runs until the
    rows are used.
    """
    by_header: dict[str, list[str]] = {}
    for file, line in for_each_file(spark, spark.read.text(path), first_line).items():
        if line is not None:
            by_header.setdefault(line, []).append(file)
    if not by_header:
        raise MissingColumnError(f"{path}: no file has a header")
    return reduce(DataFrame.union, (_read_csv(spark, files, csv_names(line), name, multi_line) for line, files in by_header.items()))


def _read_csv(spark: SparkSession, files: list[str], columns: list[str], name: str, multi_line: bool) -> DataFrame:
    """CSV files that share one header."""
    raw = (
        spark.read.schema(StructType([StructField(c, StringType()) for c in columns]))
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(files)
    )
    times = [f.name for f in SCHEMAS[name].fields if f.dataType.typeName() == "timestamp_ntz" and f.name in raw.columns]
    parsed = {c: F.to_timestamp_ntz(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")) for c in times}
    return _bind(raw.withColumns(parsed) if parsed else raw, SCHEMAS[name], files[0])


class MarketTables:
    """The four extracts of a folder as DataFrames, each opened when first used."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MarketTables":
        return cls(spark, folder)

    @cached_property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.folder, "market_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "market_customers")

    @cached_property
    def payments(self) -> DataFrame:
        return read_table(self.spark, self.folder, "market_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.folder, "market_reviews")

    def as_parquet(self) -> "MarketTables":
        """The same tables, those in CSV files written as Parquet first, so that each file is parsed once.

        All headers are looked at before anything is written.
        """
        frames = {name: read_table(self.spark, self.folder, name) for name in SCHEMAS if is_csv(self.spark, self.folder, name)}
        if not frames:
            return self
        folder = os.path.join(job_folder(self.spark, "parsed_csv"), new_run_id())
        for name, frame in frames.items():
            frame.write.parquet(table_path(folder, name))
        parsed = MarketTables(self.spark, folder)
        for name in SCHEMAS.keys() - frames.keys():
            attribute = name.removeprefix("market_")
            setattr(parsed, attribute, getattr(self, attribute))
        return parsed

    def register_views(self) -> None:
        """Register the four tables as temporary views named after the extracts."""
        self.orders.createOrReplaceTempView("market_orders")
        self.customers.createOrReplaceTempView("market_customers")
        self.payments.createOrReplaceTempView("market_payments")
        self.reviews.createOrReplaceTempView("market_reviews")
