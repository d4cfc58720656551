"""Load the marketplace's CSV export into the typed Parquet tables that all other jobs read.

Each table is `NAME.csv`, a file or a directory of files: UTF-8 with a header, RFC 4180 quoting and
timestamps like 2018-03-01 14:05:09. Fields may contain line breaks, so Spark can't split a file
across tasks; export large tables as multiple files.
"""

import csv
import functools
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnull,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructType

from aislerank.functions.concurrency import run_concurrently
from aislerank.sources import schemas
from aislerank.sources.storage import new_run_directory

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


class MalformedTableError(ValueError):
    """A table's files are missing, or a header or record doesn't match the declared schema."""


def parse_table(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Parse a table's CSV files into a checkpointed DataFrame. Only empty strings become null.

    Each file's header must match the schema exactly. Line endings may be LF or CRLF.
    """
    path = f"{csv_dir}/{name}.csv"
    expected_cols = StructType.fromDDL(schemas.RAW_TABLE_SCHEMAS[name]).names
    try:
        first_lines = (
            spark.read.text(path, lineSep="\n")
            .filter(col("_metadata.file_block_start") == 0)
            .groupBy("_metadata.file_path")
            .agg(first("value"))
            .collect()
        )
        if not first_lines:
            raise MalformedTableError(
                f"table {name} in {path} lacks the header {expected_cols}"
            )
        # Set the line separator explicitly: auto-detection also rewrites line breaks inside fields.
        files_by_separator = {}
        for file, line in sorted(first_lines):
            header = line.removeprefix("\N{BYTE ORDER MARK}")
            if next(csv.reader([header]), []) != expected_cols:
                raise MalformedTableError(
                    f"table {name} in {file} lacks the header {expected_cols}"
                )
            separator = "\r\n" if header.endswith("\r") else "\n"
            files_by_separator.setdefault(separator, []).append(unquote(file))

        dfs = [
            spark.read.option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(
                files,
                schema=schemas.RAW_TABLE_SCHEMAS[name],
                header=True,
                mode="FAILFAST",
                multiLine=True,
                lineSep=separator,
                escape='"',
                unescapedQuoteHandling="RAISE_ERROR",
            )
            for separator, files in files_by_separator.items()
        ]
        return functools.reduce(DataFrame.unionByName, dfs).checkpoint()
    except (PySparkException, Py4JJavaError) as error:
        raise MalformedTableError(
            f"table {name} can't be loaded from {path}"
        ) from error


def ingest_csv(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the nine Parquet tables and return row, null and character counts per column.

    No table is overwritten unless all nine parse successfully.
    """
    output_dir = output_dir or new_run_directory(spark, "raw_tables")
    table_names = list(schemas.RAW_TABLE_SCHEMAS)
    tables = run_concurrently(
        spark, *[functools.partial(parse_table, spark, csv_dir, n) for n in table_names]
    )

    def write_and_profile(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{output_dir}/{name}.parquet")
        saved_table = spark.read.schema(table.schema).parquet(
            f"{output_dir}/{name}.parquet"
        )
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(isnull(field.name)).alias("n_null"),
                (
                    coalesce(F.sum(length(field.name)), lit(0))
                    if field.dataType == StringType()
                    else lit(None).cast("long")
                ).alias("n_chars"),
            )
            for field in saved_table.schema
        ]
        return saved_table.agg(array(*column_stats).alias("measures")).select(
            lit(name).alias("table_name"), inline("measures")
        )

    profiles = run_concurrently(
        spark,
        *[
            functools.partial(write_and_profile, *pair)
            for pair in zip(table_names, tables)
        ],
    )
    return functools.reduce(DataFrame.unionByName, profiles)
