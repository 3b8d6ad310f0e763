"""Declared schemas of the project's tables and a reader for a folder of Parquet or CSV tables.

Schemas are declared, never inferred, so a malformed file fails loudly instead of changing
column types downstream, and Parquet scans prune to the selected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratewise.sources.csv import read_csv_header
from ratewise.sources.storage import filesystem


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RATINGS_RAW = _schema(("user_id", StringType()), ("asin", StringType()), ("rating", StringType()))

RATING_UPDATES = _schema(
    ("update_id", LongType()),
    ("user_id", StringType()),
    ("asin", StringType()),
    ("rating", IntegerType()),
    ("rated_at", TimestampType()),
    ("received_at", TimestampType()),
    ("source", StringType()),
)

STAR_RATINGS = _schema(("user_id", LongType()), ("product_id", LongType()), ("rating", IntegerType()))

PRODUCT_CATALOG = _schema(
    ("product_id", LongType()),
    ("asin", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
)

ASIN_INDEX_MAP = _schema(("asin", StringType()), ("item_index", LongType()))
USER_INDEX_MAP = _schema(("user_id", StringType()), ("user_index", LongType()))
USER_FACTORS = _schema(("user_index", LongType()), ("features", ArrayType(FloatType())))
ITEM_FACTORS = _schema(("item_index", LongType()), ("features", ArrayType(FloatType())))

#: Session setting: "true" if no value of its CSV tables has a line break, so that large files are split.
CSV_ONE_LINE = "ratewise.csv.oneLineRecords"

SCHEMAS: dict[str, StructType] = {
    "ratings_raw": RATINGS_RAW,
    "rating_updates": RATING_UPDATES,
    "star_ratings": STAR_RATINGS,
    "product_catalog": PRODUCT_CATALOG,
    "asin_index_map": ASIN_INDEX_MAP,
    "user_index_map": USER_INDEX_MAP,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "user_factors_next": USER_FACTORS,
    "item_factors_next": ITEM_FACTORS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether the folder holds `name` as Parquet."""
    hpath, fs = filesystem(spark, table_path(tables_dir, name))
    return fs.exists(hpath)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder holding one Parquet file or folder per table, or a CSV
    file or folder (``<name>.csv``, with a header line) where there is no Parquet one."""
    if not has_table(spark, tables_dir, name):
        path = f"{tables_dir.rstrip('/')}/{name}.csv"
        hpath, fs = filesystem(spark, path)
        if fs.exists(hpath):
            one_line = spark.conf.get(CSV_ONE_LINE, "false") == "true"
            return read_csv_header(spark, path, SCHEMAS[name], multi_line=not one_line)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
