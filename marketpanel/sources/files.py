"""Listing CSVs and spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

BOM = "\ufeff"  # byte-order mark, U+FEFF
# Stand-in for a quoted empty field while reading: Spark's reader would
# otherwise turn it into NULL like an unquoted empty field.
_EMPTY = "\u0000"


def _restore_empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def write_listing_csv(df: DataFrame, path: str, keep_empty: bool = False) -> None:
    """Comma CSV with a header row and no index column.

    Fields holding commas, quotes or line breaks are quoted, quotes doubled;
    leading and trailing spaces are kept. NULL is an empty field. Empty text
    is also an empty field, so it reads back as NULL, unless ``keep_empty``
    writes it as ``""`` so that ``read_listing_csv(keep_empty=True)`` gives it
    back as empty text.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""' if keep_empty else "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_listing_csv(
    spark: SparkSession, path: str, schema: T.StructType, keep_empty: bool = False, row_per_line: bool = False
) -> DataFrame:
    """Read a comma CSV with a header, every column as the schema says (text
    for listings: pt-BR ``1.234`` must not be inferred as 1.234). An empty
    field is NULL; a quoted empty field is empty text when ``keep_empty``.

    A field may hold line breaks, so each file is read by one task. With
    ``row_per_line`` large files are split over many; a row that goes on over
    a line break then fails the job once all columns are read."""
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", not row_per_line)
        .option("mode", "FAILFAST" if row_per_line else "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("enforceSchema", True)
    )
    if keep_empty:
        return _restore_empty(reader.option("emptyValue", _EMPTY).csv(path), schema)
    return reader.csv(path)


def export_spreadsheet_csv(df: DataFrame, path: str) -> None:
    """Semicolon CSV for spreadsheets: UTF-8 with a byte-order mark before the
    first header name, a header row, ``.`` as decimal mark and NULL as an empty
    field.

    Every part file is a complete spreadsheet file with its own mark and
    header; the rows are written by as many tasks as the frame has partitions.
    """
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BOM + first)
    (
        marked.write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_spreadsheet_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with a known schema (the mark is dropped with the
    header row); empty text and NULL stay apart."""
    back = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("enforceSchema", True)
        .csv(path)
    )
    return _restore_empty(back, schema)
