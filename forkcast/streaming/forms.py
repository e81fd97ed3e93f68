"""Answering new users' taste forms as they arrive, from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import newusers as nu
from forkcast.operators.factors import top_k_items
from forkcast.operators.foldin import fold_in, merged_vectors
from forkcast.operators.ranking import key_codes
from forkcast.sources.schemas import PREFERENCES
from forkcast.sources.workspace import materialize, sub_path
from forkcast.streaming.feed import append_batch, feed_stream, run_until_caught_up

ANSWERS = "request_id long, rank int, business_id_int int, name string, score float, batch_id long"


def answer_forms(forms: DataFrame, item_factors: DataFrame, names: DataFrame, reg_param: float, n: int = 10) -> DataFrame:
    """The ``n`` best items for every form that rates an item by its patterns.

    ``names`` has the item codes and names that patterns are matched with. Returns ``request_id``, ``rank``,
    ``business_id_int``, ``name`` and ``score``.
    """
    known = names.join(item_factors.select(F.col("id").alias("business_id_int")), "business_id_int", "left_semi")
    known = materialize(nu.same_names(known))
    ratings = materialize(nu.name_ratings(forms, known)).select(
        F.col("request_id").alias("user"), F.col("names").alias("item"), F.col("stars_review_int").alias("rating")
    )
    rated = known.join(ratings.select(F.col("item").alias("names")).distinct(), "names", "left_semi")
    groups = rated.select(F.col("business_id_int").alias("item"), F.col("names").alias("id"))
    users = materialize(fold_in(ratings, materialize(merged_vectors(groups, item_factors)), reg_param))
    # Scoring numbers users by 32-bit codes.
    codes = materialize(key_codes(users.select("user"), "user").select("user", F.col("dense_code").alias("id")))
    top = top_k_items(users.join(codes, "user").select("id", "features"), item_factors, n)
    return (
        top.join(codes.select(F.col("user").alias("request_id"), F.col("id").alias("user")), "user")
        .join(names.withColumnRenamed("business_id_int", "item"), "item")
        .select("request_id", "rank", F.col("item").alias("business_id_int"), "name", "score")
    )


def answer_form_stream(
    spark: SparkSession, source: str, item_factors: DataFrame, names: DataFrame, reg_param: float, out_dir: str,
    n: int = 10, files_per_batch: int | None = None,
) -> str:
    """Answer all forms that have arrived at ``source``; returns the folder of the answers.

    Called again with the same ``out_dir``, it goes on with the forms that came since. A batch that was cut
    off is answered again in the same place, so every form is answered once.
    """
    answers = sub_path(out_dir, "answers")
    write = append_batch(answers)

    def answer(batch: DataFrame, batch_id: int) -> None:
        write(answer_forms(materialize(batch), item_factors, names, reg_param, n), batch_id)

    stream = feed_stream(spark, source, files_per_batch, PREFERENCES)
    run_until_caught_up(stream.writeStream.foreachBatch(answer), sub_path(out_dir, "checkpoint"))
    return answers
