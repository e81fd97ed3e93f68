"""Result SQL (DuckDB dialect) for the streaming jobs: what each returns once the
whole feed has been processed."""

from forkcast.plans.inputs import RATING_SQL

REVIEW_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM review"

_LATEST_SQL = """
WITH latest AS (SELECT DISTINCT * FROM review QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY review_id))
"""

REVIEW_STREAM_ITEM_STATS_SQL = _LATEST_SQL + f"""
SELECT business_id, count(*) AS reviews, count({RATING_SQL.format(col="stars")}) AS ratings,
       avg({RATING_SQL.format(col="stars")}) AS mean_rating, max(ingested_at) AS last_ingested_at
FROM latest WHERE business_id IS NOT NULL GROUP BY business_id
"""

REVIEW_STREAM_DAILY_COUNTS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(date) / 86400000000) AS INTEGER) AS day, count(*) AS deliveries,
       count({RATING_SQL.format(col="stars")}) AS ratings, avg({RATING_SQL.format(col="stars")}) AS mean_rating
FROM (SELECT DISTINCT * FROM review) GROUP BY 1
"""

INCREMENTAL_TRAINING_UPSERT_SQL = _LATEST_SQL + f"""
, restaurants AS (SELECT * FROM business WHERE contains(categories, 'Restaurant') AND state = 'ON')
, profiles AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY review_count DESC,
    member_since NULLS FIRST, name NULLS FIRST, useful NULLS FIRST, funny NULLS FIRST, cool NULLS FIRST,
    fans NULLS FIRST, average_stars NULLS FIRST, elite NULLS FIRST) = 1)
SELECT r.review_id, r.user_id, r.business_id, {RATING_SQL.format(col="r.stars")} AS stars_review,
       r.useful AS useful_final, r.funny AS funny_final, r.cool AS cool_final,
       b.categories, b.city, b.name, b.postal_code, b.review_count AS review_count_final, b.stars AS stars_business,
       u.review_count AS review_count_user, u.useful AS useful_user, u.funny AS funny_user, u.cool AS cool_user, u.fans
FROM latest r JOIN restaurants b ON r.business_id = b.business_id JOIN profiles u ON r.user_id = u.user_id
"""

REVIEW_STREAM_LATE_PROFILES_SQL = f"""
SELECT r.review_id, r.ingested_at, r.user_id, r.business_id, {RATING_SQL.format(col="r.stars")} AS rating,
       b.name AS place_name, b.city, u.member_since
FROM (SELECT DISTINCT * FROM review) r JOIN business b USING (business_id)
JOIN (SELECT user_id, any_value(member_since) AS member_since FROM users GROUP BY 1) u USING (user_id)
"""

BUSINESS_JSON_ROUNDTRIP_SQL = "SELECT * FROM business"

REVIEW_CSV_ROUNDTRIP_SQL = "SELECT * FROM review"
