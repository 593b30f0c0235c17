"""What the files of an extract hold, read from their first or last bytes.

Every file is looked at, by threads of the driver and without a Spark job. A
file costs one small read, so thousands take seconds.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.sinks import file_system

THREADS = 32
# A column at the top of a Parquet schema: physical type, name, and what the values mean.
PARQUET_COLUMN = re.compile(r"^  \w+ (\S+) (.+?)(?: \((.*)\))?;?(?: \{)?$", re.MULTILINE)


def for_each_file(spark: SparkSession, frame: DataFrame, read: Callable) -> dict:
    """``read(spark, file)`` of every file behind ``frame``, by its name."""
    files = [unquote(f) for f in frame.inputFiles()]
    with ThreadPoolExecutor(THREADS) as pool:
        return dict(zip(files, pool.map(lambda f: read(spark, f), files), strict=True))


def parquet_columns(spark: SparkSession, file: str) -> dict[str, tuple[str, str]]:
    """Name, physical type and meaning of each column, from the file's footer."""
    path, _ = file_system(spark, file)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
    try:
        schema = reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()
    return {name: (physical, meaning) for physical, name, meaning in PARQUET_COLUMN.findall(schema)}


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, which may be compressed; None for an empty file."""
    path, fs = file_system(spark, file)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = fs.open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def csv_names(line: str) -> list[str]:
    """The column names of a CSV header."""
    return next(csv.reader([line.removeprefix("﻿")]))
