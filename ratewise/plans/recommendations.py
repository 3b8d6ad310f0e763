"""Jobs that score and recommend with the saved factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import dot, is_blank
from ratewise.operators import bootstrap, dictionary, folding, ranking, scoring, shared_raters, topk, updates
from ratewise.operators.encode import encode_ids
from ratewise.plans import inputs
from ratewise.sources.csv import through_single_csv
from ratewise.sources.storage import job_dir, publish_snapshot, read_snapshot
from ratewise.sources.tables import read_table

TOP_K = 3


def _top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-3 rows per user of the saved model, with rank."""
    users, items = inputs.saved_model(spark, tables_dir)
    return topk.top_k_items(users, items, TOP_K)


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-3 rows straight from the scorer (the same rows as the flattened lists)."""
    return _top(spark, tables_dir).select("user_idx", "item_idx", "score")


def _positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-3 rows scoring above zero, filtered after the cut."""
    return topk.positive_scores(_flat(spark, tables_dir))


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of every raw row matched by both dictionaries, whatever its rating."""
    return topk.rated_pairs(inputs.encoded(spark, tables_dir))


def recommend_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three best items, rated or not, as a nested list best first."""
    return topk.nest(_top(spark, tables_dir))


def flatten_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested top-3 lists unnested to one row per (user, item, score)."""
    return topk.flatten(recommend_top_k(spark, tables_dir))


def filter_positive_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-3 rows whose score is strictly above zero; lists are not refilled."""
    return _positive(spark, tables_dir)


def _with_names(spark: SparkSession, tables_dir: str, recs: DataFrame) -> DataFrame:
    """Add the product code (by index) and the catalogue name (by exact code), keeping
    recommendations of unknown products."""
    codes = read_table(spark, tables_dir, "asin_index_map").select(
        F.col("item_index").cast("int").alias("item_idx"), "asin"
    )
    names = read_table(spark, tables_dir, "product_catalog").where(F.col("asin").isNotNull()).select(
        "asin", "product_name"
    )
    return recs.join(codes, "item_idx", "left").join(names, "asin", "left")


def join_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive top-3 rows with product code and display name."""
    named = _with_names(spark, tables_dir, _positive(spark, tables_dir))
    return named.select("user_idx", "item_idx", "score", "asin", "product_name")


def exclude_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-3 rows minus the pairs the user rated; lists may come out short."""
    return topk.exclude_rated(_flat(spark, tables_dir), _rated(spark, tables_dir))


def rank_top_n_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The remaining top-3 rows ranked per user by score, ties by smaller item."""
    return topk.rank_per_user(exclude_rated_items(spark, tables_dir), TOP_K)


def recommend_unseen_refill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three best items among those they have not rated, ranked."""
    users, items = inputs.saved_model(spark, tables_dir)
    return topk.recommend_unrated(users, items, _rated(spark, tables_dir), TOP_K)


def sort_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive top-3 ordered by user descending, then score descending, then item."""
    # Sorting reads its rows twice, so they are stored rather than scored twice.
    found = job_dir(spark, "sorted_recommendations")
    _positive(spark, tables_dir).write.parquet(found)
    return spark.read.parquet(found).orderBy(
        F.col("user_idx").desc(), F.col("score").desc(), F.col("item_idx").asc()
    )


def export_recommendations_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Named positive recommendations as exactly one CSV file with a header."""
    out = out_dir or job_dir(spark, "recommendations_csv")
    named = _with_names(spark, tables_dir, _positive(spark, tables_dir)).select(
        "item_idx", "user_idx", F.col("score").alias("rating"), "product_name"
    )
    return through_single_csv(named, out, "item_idx int, user_idx int, rating double, product_name string", "item_idx")


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the modelled catalogue appears in anyone's top-3 list."""
    _, items = inputs.saved_model(spark, tables_dir)
    return topk.coverage(_flat(spark, tables_dir), items)


def publish_recommendations(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Nightly snapshot: three unrated products per reviewer with original ids and names.

    `model_dir` is what a training job saved (default: the model in the input folder). A
    retrained model brings its own dictionaries and the pairs it was trained on, which count as
    rated. The result is a new version of the snapshot table `table_dir`.
    """
    model, maps = inputs.model_folders(spark, tables_dir, model_dir)
    users, items = inputs.saved_model(spark, model)
    user_map = read_table(spark, maps, "user_index_map").where(F.col("user_id").isNotNull())
    item_map = read_table(spark, maps, "asin_index_map")
    rated = topk.rated_pairs(inputs.encoded(spark, tables_dir, maps_dir=maps))
    if maps != tables_dir:
        rated = rated.unionByName(spark.read.parquet(f"{maps}/{inputs.TRAINED_PAIRS}"))
    served = users.join(
        user_map.select(F.col("user_index").cast("int").alias("user_idx")).distinct(), "user_idx", "left_semi"
    )
    recs = topk.recommend_unrated(served, items, rated, TOP_K)
    decoded = (
        recs.join(user_map.select(F.col("user_index").cast("int").alias("user_idx"), "user_id"), "user_idx")
        .join(item_map.select(F.col("item_index").cast("int").alias("item_idx"), "asin"), "item_idx", "left")
        .join(
            read_table(spark, tables_dir, "product_catalog").where(F.col("asin").isNotNull()).select("asin", "product_name"),
            "asin",
            "left",
        )
        .select("user_id", "asin", "product_name", "score", "rank")
    )
    table = table_dir or job_dir(spark, "published_recommendations")
    publish_snapshot(decoded, table)
    return read_snapshot(spark, table)


def refresh_recs_for_updated_users(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Recompute unrated top-3 lists only for reviewers in the feed, counting their feed
    ratings as seen, and replace just their rows in the recommendation table."""
    users, items = inputs.saved_model(spark, tables_dir)
    user_map = read_table(spark, tables_dir, "user_index_map")
    item_map = read_table(spark, tables_dir, "asin_index_map")
    feed = read_table(spark, tables_dir, "rating_updates").select("user_id", "asin", F.col("rating").cast("string"))
    feed_pairs = encode_ids(feed, user_map, item_map, how="left")
    touched = feed_pairs.where(F.col("user_idx").isNotNull()).select("user_idx").distinct()
    rated = _rated(spark, tables_dir).join(touched, "user_idx", "left_semi").unionByName(topk.rated_pairs(feed_pairs))
    served = users.join(touched, "user_idx", "left_semi")
    fresh = topk.recommend_unrated(served, items, rated, TOP_K)
    table = table_dir or job_dir(spark, "recommendations")
    schema = "user_idx int, item_idx int, score double, rank int"
    kept = read_snapshot(spark, table, schema=schema).join(touched, "user_idx", "left_anti")
    publish_snapshot(kept.unionByName(fresh.select("user_idx", "item_idx", "score", "rank")), table)
    return read_snapshot(spark, table).join(touched, "user_idx", "left_semi")


def recommend_for_new_reviewers(spark: SparkSession, tables_dir: str, table_dir: str | None = None, reg: float = 0.1) -> DataFrame:
    """Three unrated products for every reviewer whom the saved model does not know, between retrains.

    Their vectors are fitted to the saved product vectors from their current ratings. The lists replace
    these reviewers' rows in the recommendation table; all other rows stay as they are."""
    users, items = inputs.saved_model(spark, tables_dir)
    raw, feed = inputs.raw(spark, tables_dir), read_table(spark, tables_dir, "rating_updates")
    codes = read_table(spark, tables_dir, "asin_index_map").select("asin", F.col("item_index").cast("int").alias("item_idx"))
    codes = codes.join(items.select("item_idx"), "item_idx", "left_semi")
    known = read_table(spark, tables_dir, "user_index_map").join(users, F.col("user_index") == F.col("user_idx"), "left_semi")
    counting = updates.current_ratings(raw, feed).join(codes, "asin").join(known, "user_id", "left_anti")
    counting = counting.select("user_id", "item_idx", "rating")
    # The scorer works on integer ids, so new reviewers are numbered for this run.
    numbers = dictionary.build_dictionary(counting, "user_id", "user_idx")
    vectors = folding.fold_in(counting.join(numbers, "user_id"), items, reg)
    pairs = raw.select("user_id", "asin").unionByName(feed.select("user_id", "asin"))
    rated = pairs.join(numbers, "user_id").join(codes, "asin").select("user_idx", "item_idx")
    found = topk.recommend_unrated(vectors, items, rated, TOP_K).join(numbers, "user_idx")
    fresh = found.select("user_id", "item_idx", "score", "rank")
    table = table_dir or job_dir(spark, "new_reviewer_recommendations")
    schema = "user_id string, item_idx int, score double, rank int"
    kept = read_snapshot(spark, table, schema=schema).join(numbers, "user_id", "left_anti")
    publish_snapshot(kept.unionByName(fresh), table)
    return read_snapshot(spark, table).join(numbers, "user_id", "left_semi")


def _most_similar(items: DataFrame, k: int) -> DataFrame:
    """``item_idx, similar_item_idx, similarity, rank``: each item's `k` nearest others by the cosine of their
    vectors; vectors of length zero have none."""
    length = F.sqrt(dot("features", "features"))
    measured = items.withColumn("length", length).where("length > 0").withColumn("share", 1 / F.col("length"))
    asked = measured.select(F.col("item_idx").alias("user_idx"), "features")
    itself = measured.select(F.col("item_idx").alias("user_idx"), "item_idx")
    near = topk.top_k_items(asked, measured, k, rated=itself, scale="share")
    lengths = measured.select(F.col("item_idx").alias("user_idx"), "length")
    return near.join(lengths, "user_idx").select(
        F.col("user_idx").alias("item_idx"), F.col("item_idx").alias("similar_item_idx"), (F.col("score") / F.col("length")).alias("similarity"), "rank"
    )


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products most like each modelled product, with codes and names, for product pages."""
    _, items = inputs.saved_model(spark, tables_dir)
    codes = read_table(spark, tables_dir, "asin_index_map").select(F.col("item_index").cast("int").alias("item_idx"), "asin")
    others = codes.join(inputs.product_names(spark, tables_dir), "asin", "left").select(
        F.col("item_idx").alias("similar_item_idx"), F.col("asin").alias("similar_asin"), F.col("product_name").alias("similar_name")
    )
    found = _most_similar(items, TOP_K).join(codes, "item_idx", "left").join(others, "similar_item_idx", "left")
    return found.select("item_idx", "asin", "similar_item_idx", "similar_asin", "similar_name", "similarity", "rank")


def products_rated_together(spark: SparkSession, tables_dir: str, min_common: int = 5) -> DataFrame:
    """The three products that most share each product's reviewers, also for products that the model doesn't
    know. Every row of the raw ratings and the feed counts, whatever its rating."""
    rows = inputs.raw(spark, tables_dir).select("user_id", "asin")
    rows = rows.unionByName(read_table(spark, tables_dir, "rating_updates").select("user_id", "asin"))
    pairs = rows.where(~is_blank("user_id") & ~is_blank("asin")).distinct()
    return shared_raters.most_shared(pairs, TOP_K, min_common)


def recommendation_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At how many users each place of the top-3 list changes between the published and the next model."""
    old, new = inputs.saved_model(spark, tables_dir), inputs.saved_model(spark, tables_dir, "_next")
    users = old[0].select("user_idx").join(new[0].select("user_idx"), "user_idx", "left_semi")
    lists = [topk.top_k_items(u.join(users, "user_idx", "left_semi"), i, TOP_K) for u, i in (old, new)]
    return ranking.changed_places(*lists, users, TOP_K)


def explain_recommendations(spark: SparkSession, tables_dir: str, liked_from: float = 4.0, liked_to: float = 5.0) -> DataFrame:
    """The reason for every recommended unrated product: the product most like it among those that the
    reviewer rated `liked_from` to `liked_to`, with its name; NULL where there is none."""
    _, items = inputs.saved_model(spark, tables_dir)
    length = F.sqrt(dot("features", "features"))
    vectors = items.select("item_idx", "features", length.alias("length")).where("length > 0")
    liked = topk.rated_pairs(inputs.encoded(spark, tables_dir).where(F.col("rating").between(liked_from, liked_to)))
    reasons = liked.join(vectors, "item_idx").select(
        "user_idx", F.col("item_idx").alias("reason_item_idx"), F.col("features").alias("_reason"), F.col("length").alias("_length")
    )
    key = ["user_idx", "item_idx", "rank"]
    recs = recommend_unseen_refill(spark, tables_dir).select(*key)
    similarity = dot("features", "_reason") / F.col("_length") / F.col("length")
    # Of equally similar products the one with the smaller index is the reason, hence the minus.
    best = F.max(F.struct(similarity.alias("similarity"), (-F.col("reason_item_idx")).alias("minus_idx"))).alias("best")
    found = recs.join(vectors, "item_idx").join(reasons, "user_idx").groupBy(*key).agg(best)
    codes = read_table(spark, tables_dir, "asin_index_map").select(F.col("item_index").cast("int").alias("reason_item_idx"), "asin")
    names = codes.join(inputs.product_names(spark, tables_dir), "asin").select("reason_item_idx", F.col("product_name").alias("reason_name"))
    explained = recs.join(found, key, "left").withColumn("reason_item_idx", -F.col("best.minus_idx"))
    return explained.join(names, "reason_item_idx", "left").select(*key, "reason_item_idx", "reason_name", F.col("best.similarity").alias("similarity"))


# --- evaluation with the saved model ----------------------------------------------------------


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable test rows with the saved model's prediction; cold rows dropped."""
    users, items = inputs.saved_model(spark, tables_dir)
    return scoring.score_pairs(inputs.test_rows(spark, tables_dir), users, items).select(
        "user_idx", "item_idx", "rating", "prediction"
    )


def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct (user, item) pairs named in the feed, scored once each."""
    users, items = inputs.saved_model(spark, tables_dir)
    feed = read_table(spark, tables_dir, "rating_updates").select("user_id", "asin", F.lit(None).cast("string").alias("rating"))
    pairs = encode_ids(
        feed, read_table(spark, tables_dir, "user_index_map"), read_table(spark, tables_dir, "asin_index_map")
    )
    return scoring.predict_distinct_pairs(pairs, users, items).select("user_idx", "item_idx", "prediction")


def align_actual_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scorable test row with its actual rating and the prediction."""
    users, items = inputs.saved_model(spark, tables_dir)
    return scoring.align_actual_predicted(inputs.test_rows(spark, tables_dir), users, items)


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_scored, rmse`` of the saved model over the scorable test rows (NULL over none)."""
    users, items = inputs.saved_model(spark, tables_dir)
    scored = scoring.score_pairs(inputs.test_rows(spark, tables_dir), users, items)
    return scoring.error_metrics(scored).select(F.col("n").alias("n_scored"), "rmse")


def mse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error and its root over the scorable test rows."""
    aligned = align_actual_predicted(spark, tables_dir)
    return scoring.error_metrics(aligned, "actual", "predicted").select(
        F.col("n").alias("n_pairs"), "mse", "rmse"
    )


def evaluate_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE on scorable test rows, or on training rows when no test row scores."""
    users, items = inputs.saved_model(spark, tables_dir)
    return scoring.evaluate_with_fallback(inputs.labelled(spark, tables_dir), users, items)


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows the model cannot score, by missing side: user, item or both."""
    users, items = inputs.saved_model(spark, tables_dir)
    return scoring.cold_start_counts(inputs.test_rows(spark, tables_dir), users, items)


def per_user_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE and scored rows per user."""
    users, items = inputs.saved_model(spark, tables_dir)
    return scoring.per_user_error(inputs.test_rows(spark, tables_dir), users, items)


def mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting the training mean for every test rating."""
    return scoring.mean_baseline(inputs.labelled(spark, tables_dir))


def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the model's three suggestions hit the products that reviewers rated in the test part, next to
    suggesting the most-rated products. Products of the training part are never suggested again."""
    users, items = inputs.saved_model(spark, tables_dir)
    pairs = inputs.labelled(spark, tables_dir).select("user_idx", "item_idx", "split").distinct()
    seen, wanted = (pairs.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    wanted = wanted.join(users.select("user_idx"), "user_idx", "left_semi")
    asked = users.join(wanted, "user_idx", "left_semi")
    # Popularity as a model of one dimension: every user has the vector (1), an item its number of raters.
    raters = seen.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n"))
    popular = items.select("item_idx").join(raters, "item_idx", "left").select("item_idx", F.array(F.coalesce("n", F.lit(0)).cast("double")).alias("features"))
    anyone = asked.select("user_idx", F.array(F.lit(1.0)).alias("features"))
    lists = {
        "model": topk.recommend_unrated(asked, items, seen, TOP_K),
        "popular": topk.recommend_unrated(anyone, popular, seen, TOP_K),
    }
    return ranking.hit_measures(lists, wanted, TOP_K)


def rmse_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's holdout error with a 95 percent confidence interval over reviewers."""
    return bootstrap.rmse_interval(align_actual_predicted(spark, tables_dir))
