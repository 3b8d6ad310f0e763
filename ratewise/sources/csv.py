"""CSV import and export.

Writing keeps every character of a value: Spark's CSV writer trims leading and trailing
white space by default, which would silently alter padded ids and names, so both trims are
switched off. Quotes are escaped by doubling (RFC 4180) and values with delimiters, quotes
or line breaks are quoted; reading back uses multi-line parsing so such values survive. That takes one
task per file; with ``multi_line=False`` large files are split, if no value has a line break. Lines end
with a line feed only, which keeps carriage returns inside values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratewise.sources.storage import stored

_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write `df` as comma-separated part files, replacing whatever the folder held."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def export_single_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write `df` as exactly one CSV file with a header, replacing the folder.

    ``repartition(1)`` (not ``coalesce(1)``) keeps everything upstream parallel; only the
    final file write runs in one task.
    """
    write_csv(df.repartition(1), path, header=header)


def through_single_csv(df: DataFrame, path: str, schema: str, repeated: str) -> DataFrame:
    """Write `df` as exactly one CSV file with a header, replacing the folder, and return its rows as read back.

    The one task that writes the file reads stored columns, sorted by the column `repeated`, so that values which
    come with it again and again take little space. The file is read back by many tasks, unless a value has a line break.
    """
    rows = stored(df.sortWithinPartitions(repeated), "exported_rows")
    write_csv(rows.coalesce(1), path, header=True)
    broken = F.lit(False)
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            broken |= F.col(field.name).rlike("[\\r\\n]")
    return read_csv_header(df.sparkSession, path, schema, multi_line=not rows.where(broken).isEmpty())


def read_headerless(spark: SparkSession, path: str, names: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read headerless CSV with every field a string, naming columns by position."""
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.read.schema(schema).options(**_READ_OPTIONS, multiLine=multi_line, header=False).csv(path)


def read_csv_header(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header line. With `schema` columns are typed as declared (matched by
    header name); without it types are inferred, which costs an extra pass over the data."""
    reader = spark.read.options(**_READ_OPTIONS, multiLine=multi_line, header=True)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("enforceSchema", "false").schema(schema).csv(path)
