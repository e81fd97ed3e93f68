"""Jobs that publish models and recommendations, and answer from what was published."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import encode as enc
from forkcast.operators import factors as fx
from forkcast.operators.joins import join_profile
from forkcast.operators.training import build_training_table
from forkcast.plans.inputs import catalog
from forkcast.plans.models import DEFAULT_FIT, TOP_N, fit_all
from forkcast.sources import tables
from forkcast.sources.published import current, publish
from forkcast.sources.workspace import materialize, run_dir, sub_path
from forkcast.streaming.forms import ANSWERS, answer_form_stream

# The model is fitted anew on everything that had arrived by these times, and at last on all reviews.
MODEL_DATES = (dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc), None)
MODEL_VERSIONS = "model-versions"


# ---------------------------------------------------------------- recommendation lists


def recommendation_lists(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """One list of ``n`` places per reviewer, published as a nested table and read back with place names.

    Readers who follow the published name ``recommendation-lists`` see the new lists once all are written.
    """
    model, encoded = fit_all(spark, data_dir)
    top = fx.top_k_items(_vectors(model.userFactors), _vectors(model.itemFactors), n)
    nested = fx.nest_recommendations(top).join(encoded.user_ids.select("user_id", "user_id_int"), "user_id_int")
    path = publish(spark, "recommendation-lists", lambda out: nested.write.parquet(out))
    return named_lists(spark.read.parquet(path), enc.item_name_dictionary(encoded.ratings))


def named_lists(nested: DataFrame, names: DataFrame) -> DataFrame:
    """Nested recommendation lists with the places' names, in the order of the list."""
    flat = fx.explode_recommendations(nested)
    # A popular place is in very many lists.
    named = join_profile(flat, names, "business_id_int", salt_from=["user_id_int"])
    by_user = named.groupBy("user_id_int").agg(F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("named"))
    return nested.join(by_user, "user_id_int").select("user_id", "user_id_int", "recommendations", F.col("named.name").alias("names"))


def _vectors(factors: DataFrame) -> DataFrame:
    return factors.select(F.col("id").cast("int").alias("id"), "features")


# ---------------------------------------------------------------- saved models


@dataclass
class SavedModel:
    """A fitted model with the dictionaries its codes belong to, as read from its folder."""

    model: ALSModel
    item_ids: DataFrame  # business_id, business_id_int, rows
    user_ids: DataFrame  # user_id, user_id_int, rows
    names: DataFrame  # business_id_int, name


def save_model(model: ALSModel, encoded: enc.Encoded, path: str) -> None:
    model.write().save(sub_path(path, "model"))
    encoded.item_ids.write.parquet(sub_path(path, "item_ids"))
    encoded.user_ids.write.parquet(sub_path(path, "user_ids"))
    enc.item_name_dictionary(encoded.ratings).write.parquet(sub_path(path, "names"))


def load_model(spark: SparkSession, path: str) -> SavedModel:
    read = lambda name: spark.read.parquet(sub_path(path, name))
    return SavedModel(ALSModel.load(sub_path(path, "model")), read("item_ids"), read("user_ids"), read("names"))


def serving_model(spark: SparkSession) -> SavedModel | None:
    """The model that :func:`als_model_versions` chose last, loaded without fitting; None before the first."""
    registry = current(spark, MODEL_VERSIONS)
    chosen = spark.read.parquet(registry).where("serving").first() if registry else None
    return load_model(spark, chosen["path"]) if chosen else None


def als_model_versions(spark: SparkSession, data_dir: str, dates: tuple[dt.datetime | None, ...] = MODEL_DATES) -> DataFrame:
    """Fit a model on what had arrived by each date, register all, and let the best one serve.

    All versions are scored on the same validation reviews: those whose reviewer and place every version
    knows. The lowest error serves, the later version on a tie, and the latest if nothing can be scored.
    Dates without any review register no version.
    """
    review, users = tables.review(spark, data_dir), tables.users(spark, data_dir)
    rows = build_training_table(review, catalog(spark, data_dir), users, carry=("ingested_at",)).where("stars_review IS NOT NULL")
    rows = materialize(rows.withColumn("side", enc.split_side(F.col("review_id"))))
    train = rows.where("side = 'train'").drop("side")
    found = []
    for version, until in enumerate(dates, 1):
        seen = train if until is None else train.where(F.col("ingested_at") < F.lit(until))
        stats = seen.agg(
            F.unix_micros(F.max("ingested_at")).alias("until"), F.count("*").alias("ratings"),
            F.count_distinct("user_id").alias("users"), F.count_distinct("business_id").alias("items"),
        ).first()
        if stats["ratings"]:
            encoded = enc.encode_ratings(seen)
            encoded = enc.Encoded(materialize(encoded.ratings), encoded.item_ids, encoded.user_ids)
            model = fx.fit_als(encoded.ratings, DEFAULT_FIT, n_ratings=stats["ratings"])
            path = run_dir(spark, f"model-version-{version}")
            save_model(model, encoded, path)
            found.append((version, stats, path))

    scored = rows.where("side = 'validation'").select("user_id", "business_id", "stars_review")
    for _, _, path in found:
        saved = load_model(spark, path)
        scored = join_profile(join_profile(scored, saved.user_ids.select("user_id"), "user_id"), saved.item_ids.select("business_id"), "business_id")
    scored = materialize(scored)
    errors = []
    for _, _, path in found:
        saved = load_model(spark, path)
        coded = join_profile(scored, saved.user_ids.drop("rows"), "user_id")
        coded = join_profile(coded, saved.item_ids.drop("rows"), "business_id")
        errors.append(fx.rmse(fx.predict(saved.model, coded), "stars_review").first())
    known = [e["rmse"] for e in errors if e["rmse"] is not None]
    best = max((i for i, e in enumerate(errors) if not known or e["rmse"] == min(known)), default=None)
    table = [
        (version, s["until"], s["ratings"], s["users"], s["items"], e["n_scored"], e["rmse"], i == best, path)
        for i, ((version, s, path), e) in enumerate(zip(found, errors, strict=True))
    ]
    registry = spark.createDataFrame(
        table, "version int, until long, ratings long, users long, items long, n_scored long, rmse double, serving boolean, path string"
    ).withColumn("trained_until", F.timestamp_micros("until"))
    written = publish(spark, MODEL_VERSIONS, lambda out: registry.write.parquet(out))
    return spark.read.parquet(written).select(
        "version", "trained_until", "ratings", "users", "items", "n_scored", "rmse", "serving"
    )


# ---------------------------------------------------------------- taste forms


def taste_form_stream(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Ten places for every arriving taste form, from a saved model that is not fitted again.

    The model is fitted and saved first, as a nightly job would do; the stream only loads it.
    """
    model, encoded = fit_all(spark, data_dir)
    path = publish(spark, "taste-form-model", lambda out: save_model(model, encoded, out))
    answers = answer_with_saved_model(spark, path, tables.table_path(data_dir, "preferences"), run_dir(spark, "taste-forms"), n)
    return spark.read.schema(ANSWERS).parquet(answers).drop("batch_id")


def answer_with_saved_model(
    spark: SparkSession, model_path: str, forms: str, out_dir: str, n: int = TOP_N, files_per_batch: int | None = None
) -> str:
    """Answer the forms that have arrived in the folder or file ``forms``; returns the folder of the answers."""
    saved = load_model(spark, model_path)
    factors = _vectors(saved.model.itemFactors)
    return answer_form_stream(spark, forms, factors, saved.names, DEFAULT_FIT.reg_param, out_dir, n, files_per_batch)
