"""Readers for the raw inputs.

The raw tables are Parquet files named after the table inside one folder;
the per-genre listing files and catalog exports can also be read from CSV.
Every reader declares its schema, so no pass over the data is spent on type
inference and the Parquet scan prunes columns and pushes filters down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import LISTING_CSV, RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (``film_catalog``, ``genre_listing``, ``review_pages``)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


# NULL is written as a lone NUL character, which text read from CSV does not
# hold; an empty text is written as "" and so stays apart from NULL.
NULL_MARK = "\u0000"

# Options that make a CSV round trip exact: quotes are doubled inside quoted
# values, values keep their outer spaces and records may span lines.  By default
# the parser takes NUL for a character that escapes quotes, and so misreads
# NULL_MARK where a cell crosses the end of its buffer.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARK,
    "emptyValue": "",
}

# The raw text of a record whose number of cells isn't the header's, or that can't be read otherwise.
BAD_RECORD = "bad_record"
SOURCE_PATH = "source_path"


def _read_records(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, options: dict) -> DataFrame:
    """The cells of every record, its raw text if it is a bad one, and the path of its file."""
    reader = spark.read.options(**CSV_OPTIONS | options, mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_RECORD)
    reader = reader.schema(T.StructType([*schema, T.StructField(BAD_RECORD, T.StringType())]))
    return reader.csv([paths] if isinstance(paths, str) else list(paths)).withColumn(SOURCE_PATH, F.col("_metadata.file_path"))


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    *,
    infer: bool = False,
    keep_bad: bool = False,
) -> DataFrame:
    """Read one CSV file, or several files with the same header, as one table.

    A declared ``schema`` is the default; ``infer=True`` asks Spark to infer
    column types instead, which costs an extra pass over the files.  A bad
    record stops the read, unless ``keep_bad=True``: then it is kept with the
    cells that could be read, its raw text in ``bad_record`` (NULL for good
    records) and its file in ``source_path``.
    """
    if keep_bad:
        if schema is None or infer:
            raise ValueError("keep_bad needs a declared schema")
        declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return _read_records(spark, paths, declared, {"enforceSchema": "false"})
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST")
    if schema is not None and not infer:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv([paths] if isinstance(paths, str) else list(paths))


def read_listing_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read delivered per-genre listing files, or folders of them, as one table.

    Files may quote every cell or only those that need it.  An empty cell, quoted or
    not, is NULL; any other text comes back as written.  Bad records are kept, with
    their raw text in ``bad_record``; ``source_path`` is the file of each record.
    """
    options = {"nullValue": "", "recursiveFileLookup": "true", "enforceSchema": "false"}
    return _read_records(spark, paths, LISTING_CSV, options)


def cell_count(record: Column) -> Column:
    """Number of cells in a CSV record's raw text; commas inside quoted cells don't part cells."""
    bare = F.regexp_replace(record, r'(^|,)"(?:[^"]++|"")*+"', "$1")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1).cast("int")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header into a new folder.

    Every non-NULL text is quoted so that the empty text and NULL differ.
    """
    df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}, quoteAll="true").csv(path)
