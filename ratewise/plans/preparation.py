"""Jobs that read, validate, profile, encode and split the raw ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import dictionary, encode, profiles, quality, splitting
from ratewise.plans import inputs
from ratewise.sources.csv import read_csv_header, read_headerless, write_csv
from ratewise.sources.storage import current_version, job_dir, publish_snapshot, read_snapshot
from ratewise.sources.tables import STAR_RATINGS, read_table

RAW_COLUMNS = ["user_id", "asin", "rating"]


# --- dictionaries -----------------------------------------------------------------------


def build_user_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the distinct reviewer ids 0..n-1 in binary order and persist the dictionary."""
    table = out_dir or job_dir(spark, "user_dictionary")
    publish_snapshot(dictionary.build_dictionary(inputs.raw(spark, tables_dir), "user_id", "user_idx"), table)
    return read_snapshot(spark, table)


def build_item_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the distinct product codes 0..n-1 in binary order; a new snapshot replaces
    the previous dictionary."""
    table = out_dir or job_dir(spark, "item_dictionary")
    publish_snapshot(dictionary.build_dictionary(inputs.raw(spark, tables_dir), "asin", "item_idx"), table)
    return read_snapshot(spark, table)


def _extend(spark: SparkSession, tables_dir: str, table: str, stored_name: str, key: str, index: str) -> DataFrame:
    """Extend the dictionary kept as snapshot table `table` (on first use, the stored map
    `stored_name`) with ids of the raw ratings and the feed, publishing a new version."""
    if current_version(spark, table) is not None:
        stored = read_snapshot(spark, table)
    else:
        stored = read_table(spark, tables_dir, stored_name)
    sources = [inputs.raw(spark, tables_dir), read_table(spark, tables_dir, "rating_updates")]
    publish_snapshot(dictionary.extend_dictionary(stored, sources, key, index), table)
    return read_snapshot(spark, table)


def extend_user_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give reviewers seen for the first time new indexes above the stored maximum."""
    table = out_dir or job_dir(spark, "user_dictionary_extended")
    return _extend(spark, tables_dir, table, "user_index_map", "user_id", "user_index")


def extend_item_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give product codes seen for the first time new indexes above the stored maximum."""
    table = out_dir or job_dir(spark, "item_dictionary_extended")
    return _extend(spark, tables_dir, table, "asin_index_map", "asin", "item_index")


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL reviewer ids of the raw ratings, compared exactly."""
    return dictionary.distinct_ids(inputs.raw(spark, tables_dir), "user_id")


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL product codes of the raw ratings, compared exactly."""
    return dictionary.distinct_ids(inputs.raw(spark, tables_dir), "asin")


def dictionary_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the stored dictionaries that would break encoding or training."""
    users = quality.dictionary_problems(read_table(spark, tables_dir, "user_index_map"), "user", "user_id", "user_index")
    items = quality.dictionary_problems(read_table(spark, tables_dir, "asin_index_map"), "item", "asin", "item_index")
    return users.unionByName(items)


def unmapped_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per reviewer id or product code missing from the stored dictionaries."""
    return quality.unmapped_ids(
        inputs.raw(spark, tables_dir),
        read_table(spark, tables_dir, "user_index_map"),
        read_table(spark, tables_dir, "asin_index_map"),
    )


# --- encoding -------------------------------------------------------------------------------


def encode_ids_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings with ids replaced by stored indexes; rows with an unmapped id dropped."""
    return inputs.encoded(spark, tables_dir, "inner")


def encode_ids_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw rating with stored indexes, NULL where an id is unmapped."""
    return inputs.encoded(spark, tables_dir, "left")


def cast_rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-keyed star ratings as INT indexes and a DOUBLE rating, no range check."""
    return encode.to_triples(read_table(spark, tables_dir, "star_ratings"))


def collapse_pair_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training row per (customer, product) with its highest non-NULL rating."""
    return encode.collapse_pairs(encode.to_triples(read_table(spark, tables_dir, "star_ratings")))


# --- validation -----------------------------------------------------------------------------


def ingest_raw_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid raw rows (numeric rating) to a clean table and the rest, with a reason,
    to a quarantine table; return the clean rows."""
    out = out_dir or job_dir(spark, "raw_ratings_ingest")
    quality.write_validated(inputs.raw(spark, tables_dir), out)
    return quality.read_validated(spark, out, "clean")


def quarantine_raw_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows failing validation, each with the first rule it breaks."""
    return quality.split_raw_ratings(inputs.raw(spark, tables_dir))[1]


def ingest_star_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read star ratings with the declared schema and write them in one pass as valid rows
    (rating 1..5) and quarantined rows with a reason; return the valid rows."""
    out = out_dir or job_dir(spark, "star_ratings_ingest")
    quality.write_star_validated(read_table(spark, tables_dir, "star_ratings"), out)
    return quality.read_star_validated(spark, out, "valid")


# --- profiles -------------------------------------------------------------------------------


def item_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parsed rating per product code; unparsable ratings are ignored."""
    return profiles.item_avg_rating(inputs.raw(spark, tables_dir))


def count_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw rating rows before any cleaning."""
    return profiles.count_rows(inputs.raw(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per parsed rating value, unparsable ratings in the NULL row."""
    return profiles.rating_histogram(inputs.raw(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: rows, distinct products, valid ratings and their mean."""
    return profiles.user_activity(inputs.raw(spark, tables_dir))


def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: rows, distinct raters, valid ratings, their mean, minimum and maximum."""
    return profiles.item_rating_summary(inputs.raw(spark, tables_dir))


def conflicting_pair_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reviewer, product) pairs rated with at least two different valid values."""
    return profiles.conflicting_pairs(inputs.raw(spark, tables_dir))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return profiles.duplicate_rows(inputs.raw(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per product code the catalogue does not know."""
    return profiles.orphan_ratings(inputs.raw(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def top_items_by_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most valid ratings, ranked."""
    return profiles.top_items(inputs.raw(spark, tables_dir), 10)


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings, rated products and mean rating per catalogue department."""
    return profiles.category_summary(inputs.raw(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def approx_item_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per product, from one sketch each."""
    return profiles.approx_item_raters(inputs.raw(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of valid ratings per product, bounded rank error."""
    return profiles.approx_rating_quantiles(inputs.raw(spark, tables_dir))


# --- splits, samples and subsets ------------------------------------------------------------


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable encoded rows labelled train/test by the seeded pair hash, 80/20."""
    return inputs.labelled(spark, tables_dir, 80)


def except_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable encoded rows that do not occur among the training rows."""
    rows = inputs.usable(spark, tables_dir)
    train, _ = splitting.hash_split(rows, 80)
    return splitting.except_holdout(rows, train)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable encoded rows labelled train/test by a seeded uniform draw, 80/20."""
    drawn = inputs.encoded(spark, tables_dir, draw_seed=42).where(F.col("rating").isNotNull())
    return splitting.label_drawn(drawn, 0.8)


def sample_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of about 80% of the raw rows."""
    return splitting.bernoulli_sample(inputs.raw(spark, tables_dir), 0.8, 42)


def limit_subset(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first n raw rows in binary order of user_id, asin, rating (NULLs first)."""
    return splitting.ordered_subset(inputs.raw(spark, tables_dir), n, RAW_COLUMNS)


def export_rating_subset(spark: SparkSession, tables_dir: str, n: int = 3000, out_dir: str | None = None) -> DataFrame:
    """Write the first n raw rows (binary order of all columns) as headerless CSV,
    replacing the folder, and return the rows read back."""
    out = out_dir or job_dir(spark, "rating_subset")
    subset = splitting.ordered_subset(inputs.raw(spark, tables_dir), n, RAW_COLUMNS)
    write_csv(subset, out, header=False)
    return read_headerless(spark, out, RAW_COLUMNS)


# --- CSV round trips --------------------------------------------------------------------------


def star_ratings_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write star ratings as CSV with a header and read them back with declared types."""
    out = out_dir or job_dir(spark, "star_ratings_csv")
    write_csv(read_table(spark, tables_dir, "star_ratings"), out, header=True)
    return read_csv_header(spark, out, STAR_RATINGS)


def star_ratings_csv_inferred(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write star ratings as CSV with a header and read them back inferring the column types
    from the text (an extra pass over the file); whole numbers come back as integers."""
    out = out_dir or job_dir(spark, "star_ratings_csv_inferred")
    write_csv(read_table(spark, tables_dir, "star_ratings"), out, header=True)
    return read_csv_header(spark, out)


def raw_ratings_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw triples as headerless CSV and read them back as strings named by position."""
    out = out_dir or job_dir(spark, "raw_ratings_csv")
    write_csv(inputs.raw(spark, tables_dir), out, header=False)
    return read_headerless(spark, out, RAW_COLUMNS)


# --- preparation pipeline ---------------------------------------------------------------------


def prepare_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw triples -> persisted user and item dictionaries, per-item averages and encoded
    rows (one per input row, NULL index where the id is NULL)."""
    out = out_dir or job_dir(spark, "prepared_ratings")
    raw = inputs.raw(spark, tables_dir)
    users = dictionary.build_dictionary(raw, "user_id", "user_idx")
    users.write.mode("overwrite").parquet(f"{out}/user_dictionary")
    items = dictionary.build_dictionary(raw, "asin", "item_idx")
    items.write.mode("overwrite").parquet(f"{out}/item_dictionary")
    profiles.item_avg_rating(raw).write.mode("overwrite").parquet(f"{out}/item_averages")
    rows = encode.encode_ids(
        raw,
        spark.read.parquet(f"{out}/user_dictionary"),
        spark.read.parquet(f"{out}/item_dictionary"),
        how="left",
        user_index="user_idx",
        item_index="item_idx",
    )
    rows.write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")
