"""What was known before each rating, and the review versions it is computed from."""

from __future__ import annotations

import datetime as dt
import random

from forkcast.operators.feed import FACT_COLUMNS, latest_versions
from forkcast.operators.history import earlier_ratings
from forkcast.sources import tables

SCHEMA = "id int, place string, user string, date timestamp, rating int"


def made_up_ratings() -> list[tuple]:
    """Few moments on few days, so many ratings share one; some lack a value, and two rows come twice."""
    pick = random.Random(7)
    moment = lambda: dt.datetime(2018, 1, pick.randint(1, 4), pick.randint(0, 2), 0, 0, pick.randint(0, 1))
    some = lambda value: None if pick.random() < 0.1 else value
    rows = [(i, some(pick.choice("aaab")), some(pick.choice("xyz")), some(moment()), some(pick.randint(1, 5))) for i in range(120)]
    return rows + rows[:2]


def expected(rows: list[tuple], key: int) -> list[tuple]:
    """By comparing all pairs: a rating without a date is earlier than all with one."""
    found = []
    for row in rows:
        if row[key] is not None and row[3] is not None:
            known = [r[4] for r in rows if r[key] == row[key] and r[4] is not None and (r[3] is None or r[3] < row[3])]
            found.append((*row, len(known), sum(known) / len(known) if known else None))
    return found


def test_earlier_ratings_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_ratings()
    by_place = earlier_ratings(spark.createDataFrame(rows, SCHEMA), "place", "place")
    by_both = earlier_ratings(by_place, "user", "user").select(
        "id", "place", "user", "date", "rating", "place_ratings", "place_mean", "user_ratings", "user_mean"
    )
    want = expected(expected(rows, 1), 2)
    assert sorted(map(repr, map(tuple, by_both.collect()))) == sorted(map(repr, want))


def test_history_of_reviewers_does_not_repeat_that_of_places(spark):
    rows = spark.createDataFrame(made_up_ratings(), SCHEMA)
    both = earlier_ratings(earlier_ratings(rows, "place", "place"), "user", "user")
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # one for each kind of history


def test_latest_versions_read_only_the_columns_asked_for(spark, sf001):
    review = tables.review(spark, sf001)
    facts = latest_versions(review, FACT_COLUMNS)
    assert "text" not in facts._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]
    whole = latest_versions(review).select(FACT_COLUMNS)
    assert facts.columns == FACT_COLUMNS and facts.exceptAll(whole).count() == whole.exceptAll(facts).count() == 0
