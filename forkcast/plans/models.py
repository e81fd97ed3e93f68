"""Jobs that fit, evaluate, tune and apply matrix-factorization models."""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import blockfit as bf
from forkcast.operators import encode as enc
from forkcast.operators import factors as fx
from forkcast.operators import newusers as nu
from forkcast.operators.implicit import implicit_feedback
from forkcast.operators.joins import join_profile
from forkcast.operators.lookup import resolve_exact
from forkcast.operators.ranking import key_codes
from forkcast.plans.encoding import encode_from_csv, encoded_ratings
from forkcast.plans.inputs import TRAINING_TABLE_SQL, catalog
from forkcast.plans.similar import EXAMPLE_QUERY, similar_items
from forkcast.sources import tables
from forkcast.sources.workspace import materialize, run_dir, sub_path

log = logging.getLogger(__name__)

# Settings of the model that serves recommendations.
DEFAULT_FIT = fx.FitSettings(rank=16, reg_param=0.3, max_iter=17)
# Tuning grid: ranks (outer loop) by regularization values (inner loop), 20 iterations each.
GRID_RANKS = [10, 12, 14, 16, 18, 20, 22, 24]
GRID_REG_PARAMS = [0.01, 0.02, 0.1, 0.2, 0.3, 0.5]
GRID_MAX_ITER = 20
# Learning curve: iteration counts refitted from scratch at rank 20, regParam 0.3.
CURVE_ITERATIONS = list(range(10, 25))
CURVE_FIT = fx.FitSettings(rank=20, reg_param=0.3)
TOP_N = 10
# Example taste forms: liked and disliked names or LIKE patterns.
EXAMPLE_LIKED = ["Harbourfront Food Hall", "Burger Stop"]
EXAMPLE_DISLIKED = ["Noodle House"]
EXAMPLE_ADD_LIKED = ["Burger Stop", "Sam's Fish & Chips", "Caf_ Lumi%"]
EXAMPLE_ADD_DISLIKED = ["Noodle House", "Burger Stop"]
# Implicit-feedback model: confidence 1 + alpha * strength on observed (reviewer, place) pairs.
IMPLICIT_FIT = fx.FitSettings(rank=16, reg_param=0.1, max_iter=15, implicit=True, alpha=2.0)


# ---------------------------------------------------------------- fitting on all ratings


def fit_all(spark: SparkSession, data_dir: str, settings: fx.FitSettings = DEFAULT_FIT):
    """Fit on every complete encoded rating; returns (model, encoded)."""
    encoded = encoded_ratings(spark, data_dir)
    model = fx.fit_als(enc.complete_ratings(encoded.ratings), settings)
    return model, encoded


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of a model fitted on all ratings; the model is saved."""
    model, _ = fit_all(spark, data_dir)
    model.write().overwrite().save(sub_path(run_dir(spark, "als-model"), "model"))
    return fx.factor_table(model)


def als_factor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors with the original ids, written with both dictionaries as one versioned output."""
    model, encoded = fit_all(spark, data_dir)
    users = model.userFactors.join(
        encoded.user_ids.select(F.col("user_id_int").alias("id"), F.col("user_id").alias("source_id")), "id"
    ).select(F.lit("user").alias("side"), F.col("id").alias("code"), "source_id", "features")
    items = model.itemFactors.join(
        encoded.item_ids.select(F.col("business_id_int").alias("id"), F.col("business_id").alias("source_id")), "id"
    ).select(F.lit("item").alias("side"), F.col("id").alias("code"), "source_id", "features")
    out = run_dir(spark, "factor-export")
    users.unionByName(items).write.mode("overwrite").parquet(sub_path(out, "factors"))
    encoded.item_ids.write.mode("overwrite").parquet(sub_path(out, "item_ids"))
    encoded.user_ids.write.mode("overwrite").parquet(sub_path(out, "user_ids"))
    model.write().overwrite().save(sub_path(out, "model"))
    return spark.read.parquet(sub_path(out, "factors")).select(
        "side", F.col("code").cast("int"), "source_id", "features"
    )


def _factors(model: ALSModel, side: str) -> DataFrame:
    table = model.userFactors if side == "user" else model.itemFactors
    return table.select(F.col("id").cast("int").alias("id"), "features")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring places for every reviewer, rated ones included."""
    model, _ = fit_all(spark, data_dir)
    top = fx.top_k_items(_factors(model, "user"), _factors(model, "item"), TOP_N)
    return top.select(
        F.col("user").alias("user_id_int"), "rank", F.col("item").alias("business_id_int"), "score"
    )


def recommend_unseen_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring places each reviewer has not rated yet."""
    model, encoded = fit_all(spark, data_dir)
    seen = enc.complete_ratings(encoded.ratings).select(
        F.col("user_id_int").alias("user"), F.col("business_id_int").alias("item")
    )
    top = fx.top_k_items(_factors(model, "user"), _factors(model, "item"), TOP_N, seen=seen)
    return top.select(
        F.col("user").alias("user_id_int"), "rank", F.col("item").alias("business_id_int"), "score"
    )


def recommendation_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalog the top-ten lists for all users reach."""
    model, encoded = fit_all(spark, data_dir)
    top = fx.top_k_items(_factors(model, "user"), _factors(model, "item"), TOP_N)
    reached = top.agg(
        F.count_distinct("user").alias("users"), F.count_distinct("item").alias("items_recommended")
    )
    catalog = enc.complete_ratings(encoded.ratings).agg(F.count_distinct("business_id_int").alias("catalog_items"))
    catalog_items = catalog.first()["catalog_items"]
    return reached.select(
        "users",
        "items_recommended",
        F.lit(catalog_items).cast("long").alias("catalog_items"),
        (F.col("items_recommended") / F.lit(float(catalog_items)) if catalog_items else F.lit(None).cast("double"))
        .alias("coverage"),
    )


# ---------------------------------------------------------------- holdout evaluation


@dataclass
class Holdout:
    train: DataFrame
    validation: DataFrame
    scored: DataFrame
    incomplete: DataFrame


def holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Encoded, rated rows split by the keyed hash; ``scored`` are validation rows a model can score.

    ``incomplete`` lists the rows left out of the fit for a missing rating, reviewer or place.
    """
    encoded = encoded_ratings(spark, data_dir, keep=("review_id",)).ratings
    rated = encoded.where(F.col("stars_review_int").isNotNull()).withColumn("side", enc.split_side(F.col("review_id")))
    train = enc.complete_ratings(rated.where(F.col("side") == "train")).drop("side")
    validation = rated.where(F.col("side") == "validation").drop("side")
    seen_users = train.select("user_id_int").distinct()
    seen_items = train.select("business_id_int").distinct()
    # Inner joins with distinct keys act as semi-joins, planned by size and salted for hot keys.
    scored = join_profile(join_profile(validation, seen_users, "user_id_int"), seen_items, "business_id_int")
    return Holdout(train, validation, scored, enc.null_audit(encoded))


def als_predict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation reviews scored by a model fitted on the training side."""
    h = holdout(spark, data_dir)
    model = fx.fit_als(h.train, DEFAULT_FIT)
    return fx.predict(model, h.validation).select(
        "review_id", "user_id_int", "business_id_int", F.col("stars_review_int").alias("rating"),
        F.col("prediction").cast("float"),
    )


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of always predicting the mean training rating, over the scorable validation rows."""
    h = holdout(spark, data_dir)
    mean = h.train.agg(F.avg(F.col("stars_review_int").cast("double")).alias("m")).first()["m"]
    baseline = fx.rmse(h.scored.withColumn("prediction", F.lit(mean).cast("double")))
    return baseline.select(F.lit(mean).cast("double").alias("train_mean"), "n_scored", "rmse")


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows a training-side model cannot score, by cause."""
    h = holdout(spark, data_dir)
    users = h.train.select("user_id_int").distinct().withColumn("_u", F.lit(True))
    items = h.train.select("business_id_int").distinct().withColumn("_i", F.lit(True))
    with_users = join_profile(h.validation, users, "user_id_int", how="left")
    flagged = join_profile(with_users, items, "business_id_int", how="left")
    no_user, no_item = F.col("_u").isNull(), F.col("_i").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("validation_rows"),
        F.count(F.when(no_user, True)).alias("unseen_user_rows"),
        F.count(F.when(no_item, True)).alias("unseen_item_rows"),
        F.count(F.when(no_user & no_item, True)).alias("unseen_both_rows"),
        F.count(F.when(~no_user & ~no_item, True)).alias("scored_rows"),
    )


def als_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of a training-side fit next to the predict-the-mean baseline."""
    h = holdout(spark, data_dir)
    log.info("rows dropped before fitting: %d", h.incomplete.count())
    counts = h.train.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("stars_review_int").cast("double")).alias("m")
    ).first()
    model = fx.fit_als(h.train, DEFAULT_FIT, n_ratings=counts["n"])
    scored = fx.predict(model, h.scored)
    err = F.col("stars_review_int").cast("double") - F.col("prediction").cast("double")
    base = F.col("stars_review_int").cast("double") - F.lit(counts["m"]).cast("double")
    n_validation = h.validation.count()
    return scored.agg(
        F.lit(counts["n"]).cast("long").alias("n_train"),
        F.lit(n_validation).cast("long").alias("n_validation"),
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def fits_at_once(spark: SparkSession, n_ratings: int) -> int:
    """How many fits on so many ratings the cluster's cores can run side by side."""
    return max(1, spark.sparkContext.defaultParallelism // fx.als_blocks(n_ratings))


def _side_by_side(work: Callable, inputs: list, at_once: int) -> Iterator:
    """Results of ``work`` in the order of ``inputs``, computed ``at_once`` at a time."""
    with ThreadPoolExecutor(at_once) as pool:
        running = deque()
        for one in inputs:
            if len(running) == at_once:
                yield running.popleft().result()
            running.append(pool.submit(work, one))
        while running:
            yield running.popleft().result()


def tune(
    spark: SparkSession,
    data_dir: str,
    ranks: list[int] = GRID_RANKS,
    reg_params: list[float] = GRID_REG_PARAMS,
    max_iter: int = GRID_MAX_ITER,
) -> tuple[DataFrame, ALSModel | None]:
    """Grid search over rank (outer loop) and regParam (inner loop) on one holdout.

    Both sides stay cached while the fits run and are released afterwards. A fit
    keeps as many cores busy as it has blocks, so as many fits run side by side
    as the cluster has room for; ``seconds`` is the time of a fit among them. Only
    the best model so far is kept. The lowest RMSE wins; a tie goes to the later
    grid point. Returns the result table and the best model.
    """
    best, best_model, rows = None, None, []
    grid = [(rank, reg) for rank in ranks for reg in reg_params]
    with _cached(holdout(spark, data_dir)) as (train, scored, n_train):

        def fit(point: tuple[int, float]) -> tuple:
            setting = replace(DEFAULT_FIT, rank=point[0], reg_param=point[1], max_iter=max_iter)
            return fx.timed_fit_and_score(train, scored, setting, n_train)

        for (rank, reg), (model, error, seconds) in zip(grid, _side_by_side(fit, grid, fits_at_once(spark, n_train))):
            if error is not None and (best is None or error <= rows[best][2]):
                best, best_model = len(rows), model
            rows.append((rank, float(reg), error, float(seconds)))
    marked = [(*row, i == best) for i, row in enumerate(rows)]
    table = spark.createDataFrame(marked, "rank int, reg_param double, rmse double, seconds double, is_best boolean")
    return table, best_model


@contextmanager
def _cached(h: Holdout):
    """Training and scorable validation rows, cached for many fits, and the number of training rows."""
    train = h.train.persist(StorageLevel.MEMORY_AND_DISK)
    scored = h.scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored.count()  # or the first fit's time would include reading both
        yield train, scored, train.count()
    finally:
        train.unpersist()
        scored.unpersist()


def save_tuning(spark: SparkSession, table: DataFrame, model: ALSModel | None) -> str:
    """Write a tuning table and its best model side by side; returns their folder."""
    out = run_dir(spark, "als-tuning")
    table.write.parquet(sub_path(out, "results"))
    if model is not None:
        model.write().save(sub_path(out, "best-model"))
    log.info("tuning results and best model: %s", out)
    return out


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE for each (rank, regParam) of the grid, best fit marked; the best model is saved."""
    return spark.read.parquet(sub_path(save_tuning(spark, *tune(spark, data_dir)), "results"))


def als_learning_curve(spark: SparkSession, data_dir: str, iterations: list[int] = CURVE_ITERATIONS) -> DataFrame:
    """Validation RMSE and fit time for each iteration count, each fit from scratch.

    All fits read the same blocks of ratings. A fit keeps one core per block busy, so as many run side by side
    as the cluster has room for; ``seconds`` is the time of a fit among them.
    """
    with _cached(holdout(spark, data_dir)) as (train, scored, n_train):
        cut = bf.cut_into_blocks(train, CURVE_FIT, n_train)

        def fit(n: int) -> tuple:
            start = time.perf_counter()
            model = bf.fit_blocks(cut, n)
            try:
                return fx.rmse(fx.predict(model, scored)).first()["rmse"], time.perf_counter() - start
            finally:
                model.release()

        try:
            at_once = max(1, spark.sparkContext.defaultParallelism // cut.blocks)
            fitted = list(_side_by_side(fit, iterations, at_once))
        finally:
            cut.release()
    rows = [(n, error, float(seconds)) for n, (error, seconds) in zip(iterations, fitted)]
    return spark.createDataFrame(rows, "max_iter int, rmse double, seconds double")


# ---------------------------------------------------------------- new users


def add_users(encoded: enc.Encoded, forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New users' rating rows and the full table (existing ratings followed by them)."""
    first = enc.next_user_id(encoded.ratings).first()["next_user_id"]
    new_rows = nu.new_user_rows(encoded.ratings, forms, first)
    return new_rows, nu.with_new_users(encoded.ratings, new_rows)


def add_new_user(
    spark: SparkSession, data_dir: str, liked: list[str] = EXAMPLE_ADD_LIKED, disliked: list[str] = EXAMPLE_ADD_DISLIKED
) -> DataFrame:
    """The rating rows added for one new user who likes and dislikes the given names."""
    new_rows, _ = add_users(encoded_ratings(spark, data_dir), nu.single_form(spark, liked, disliked))
    return new_rows.select("business_id_int", "user_id_int", "stars_review_int", "name")


def recommend_for_new_user(
    spark: SparkSession,
    data_dir: str,
    liked: list[str] = EXAMPLE_LIKED,
    disliked: list[str] | None = EXAMPLE_DISLIKED,
    settings: fx.FitSettings = DEFAULT_FIT,
    n: int = TOP_N,
) -> DataFrame:
    """Ten places for a new user, from a refit on all ratings plus the user's own.

    Reads the training CSV as text, encodes it, lists incomplete rows, fails
    when no name matches, fits with a fixed seed and attaches names with one
    join against the item dictionary.
    """
    encoded, _ = encode_from_csv(spark, data_dir, keep_dictionaries=False)
    new_rows, table = add_users(encoded, nu.single_form(spark, liked, disliked))
    first = new_rows.select("user_id_int").first()
    if first is None:
        raise ValueError(f"no place name matches any of liked={liked!r} disliked={disliked!r}")
    new_code = first["user_id_int"]
    log.info("rows dropped before fitting: %d", enc.null_audit(table).count())
    model = fx.fit_als(enc.complete_ratings(table), settings)
    user = _factors(model, "user").where(F.col("id") == new_code)
    top = fx.top_k_items(user, _factors(model, "item"), n)
    names = enc.item_name_dictionary(encoded.ratings).withColumnRenamed("business_id_int", "item")
    return top.join(names, "item", "left").select(
        "rank", F.col("item").alias("business_id_int"), "name", "score"
    )


def batch_new_user_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Ten places for every taste form; all new users are added before one refit."""
    encoded = encoded_ratings(spark, data_dir)
    new_rows, table = add_users(encoded, tables.preferences(spark, data_dir))
    model = fx.fit_als(enc.complete_ratings(table), DEFAULT_FIT)
    requests = new_rows.select("request_id", F.col("user_id_int").alias("id")).distinct()
    users = _factors(model, "user").join(requests.select("id"), "id", "left_semi")
    top = fx.top_k_items(users, _factors(model, "item"), n)
    return top.join(requests.withColumnRenamed("id", "user"), "user").select(
        "request_id", "rank", F.col("item").alias("business_id_int"), "score"
    )


def knn_als_agreement(spark: SparkSession, data_dir: str, query_name: str = EXAMPLE_QUERY, n: int = TOP_N) -> DataFrame:
    """Overlap between the nearest-neighbour list of a place and the factor-model list
    of a new user who likes only that place."""
    knn = similar_items(spark, data_dir, query_name, n).select("business_id")
    encoded = encoded_ratings(spark, data_dir)
    new_rows, table = add_users(encoded, nu.single_form(spark, [query_name], None))
    first = new_rows.select("user_id_int").first()
    if first is None:
        als = spark.createDataFrame([], "business_id string")
    else:
        model = fx.fit_als(enc.complete_ratings(table), DEFAULT_FIT)
        user = _factors(model, "user").where(F.col("id") == first["user_id_int"])
        # The list leaves out the place asked about, not the other outlets that share its name.
        place = resolve_exact(spark.createDataFrame([(query_name,)], "name string"), catalog(spark, data_dir))
        own = encoded.item_ids.join(place, "business_id").select(
            F.lit(first["user_id_int"]).alias("user"), F.col("business_id_int").alias("item")
        )
        top = fx.top_k_items(user, _factors(model, "item"), n, seen=own)
        als = top.join(
            encoded.item_ids.select(F.col("business_id_int").alias("item"), "business_id"), "item"
        ).select("business_id")
    knn_ids = {r[0] for r in knn.collect()}
    als_ids = {r[0] for r in als.collect()}
    union = knn_ids | als_ids
    overlap = len(knn_ids & als_ids)
    jaccard = overlap / len(union) if union else None
    return spark.createDataFrame(
        [(len(knn_ids), len(als_ids), overlap, jaccard)], "knn_items int, als_items int, overlap int, jaccard double"
    )


# ---------------------------------------------------------------- implicit feedback


def implicit_feedback_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference strength per (reviewer, place) from distinct reviews and tips."""
    return implicit_feedback(tables.review(spark, data_dir), tables.tip(spark, data_dir))


def implicit_als_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Ten places per reviewer from an implicit-feedback factorization of reviews and tips."""
    matrix = implicit_feedback(tables.review(spark, data_dir), tables.tip(spark, data_dir))
    users = key_codes(matrix, "user_id").select("user_id", F.col("dense_code").alias("u"))
    items = key_codes(matrix, "business_id").select("business_id", F.col("dense_code").alias("i"))
    coded = join_profile(join_profile(matrix, users, "user_id"), items, "business_id").select(
        "u", "i", F.col("strength").cast("float").alias("strength")
    )
    model = fx.fit_als(coded, IMPLICIT_FIT, user_col="u", item_col="i", rating_col="strength")
    top = fx.top_k_items(_factors(model, "user"), _factors(model, "item"), n)
    return (
        top.join(users.withColumnRenamed("u", "user"), "user")
        .join(items.withColumnRenamed("i", "item"), "item")
        .select("user_id", "rank", "business_id", "score")
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

IMPLICIT_FEEDBACK_MATRIX_SQL = """
WITH r AS (SELECT user_id, business_id, count(DISTINCT review_id) AS reviews FROM review
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_id, business_id, count(*) AS tips FROM (SELECT DISTINCT * FROM tip)
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, business_id, coalesce(reviews, 0) AS reviews, coalesce(tips, 0) AS tips,
       coalesce(reviews, 0) + coalesce(tips, 0) AS strength
FROM r FULL OUTER JOIN t USING (user_id, business_id)
"""

_HOLDOUT_SQL = TRAINING_TABLE_SQL + """
, coded AS (
  SELECT CAST(rank() OVER (ORDER BY business_id) AS INTEGER) AS business_id_int,
         CAST(rank() OVER (ORDER BY user_id) AS INTEGER) AS user_id_int,
         stars_review AS stars_review_int, name, review_id
  FROM training
), rated AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('1992:' || review_id), 1, 8))::BIGINT % 10000 < 8000
                 THEN 'train' ELSE 'validation' END AS side
  FROM coded WHERE stars_review_int IS NOT NULL
), v AS (
  SELECT *, user_id_int IN (SELECT user_id_int FROM rated WHERE side = 'train') AS seen_user,
            business_id_int IN (SELECT business_id_int FROM rated WHERE side = 'train') AS seen_item
  FROM rated WHERE side = 'validation'
)
"""

COLD_START_COUNTS_SQL = _HOLDOUT_SQL + """
SELECT count(*) AS validation_rows,
       count(*) FILTER (WHERE NOT seen_user) AS unseen_user_rows,
       count(*) FILTER (WHERE NOT seen_item) AS unseen_item_rows,
       count(*) FILTER (WHERE NOT seen_user AND NOT seen_item) AS unseen_both_rows,
       count(*) FILTER (WHERE seen_user AND seen_item) AS scored_rows
FROM v
"""

MEAN_BASELINE_RMSE_SQL = _HOLDOUT_SQL + """
, m AS (SELECT avg(stars_review_int) AS train_mean FROM rated WHERE side = 'train')
SELECT train_mean, count(*) AS n_scored, sqrt(avg(power(stars_review_int - train_mean, 2))) AS rmse
FROM v, m WHERE seen_user AND seen_item GROUP BY train_mean
"""


def _pattern_rows(liked: list[str], disliked: list[str]) -> str:
    rows = [(p, "false") for p in liked] + [(p, "true") for p in disliked]
    return ", ".join("('" + p.replace("'", "''") + "', " + flag + ")" for p, flag in rows)


ADD_NEW_USER_SQL = _HOLDOUT_SQL + f"""
, dict AS (SELECT DISTINCT business_id_int, name FROM coded)
, matched AS (
  SELECT d.business_id_int, d.name, bool_or(p.disliked) AS disliked
  FROM dict d JOIN (VALUES {_pattern_rows(EXAMPLE_ADD_LIKED, EXAMPLE_ADD_DISLIKED)}) p(pattern, disliked)
    ON d.name LIKE p.pattern
  GROUP BY d.business_id_int, d.name
)
SELECT business_id_int, CAST((SELECT coalesce(max(user_id_int), 0) + 1 FROM coded) AS INTEGER) AS user_id_int,
       CASE WHEN disliked THEN 1 ELSE 5 END AS stars_review_int, name
FROM matched
"""
