"""DuckDB statements that state what the streaming jobs hold once the whole table has arrived.

Each equals a batch statement over the whole table, whatever the batches were.
"""

from ratingkit.plans.data_sql import CURRENT_RATINGS_SQL, INGEST_RATING_LINES_SQL

STREAM_RATING_INGEST_SQL = INGEST_RATING_LINES_SQL

STREAM_CURRENT_RATINGS_SQL = CURRENT_RATINGS_SQL

_USABLE = "SELECT * FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL"

STREAM_HOURLY_COUNTS_SQL = f"""WITH h AS (SELECT CAST(floor((rated_epoch % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour
           FROM ({_USABLE}))
SELECT CAST(r.range AS INTEGER) AS hour, count(h.hour) AS n
FROM range(24) r LEFT JOIN h ON h.hour = r.range GROUP BY 1"""

STREAM_DAILY_COUNTS_SQL = f"""SELECT CAST(DATE '1970-01-01' + CAST(floor(rated_epoch / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS n, avg(rating) AS avg_rating
FROM ({_USABLE}) GROUP BY 1"""

STREAM_MOVIE_RUNNING_STATS_SQL = f"""SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, max(ingested_at) AS last_ingested_at
FROM ({_USABLE}) GROUP BY movie_id"""

STREAM_LATE_ARRIVALS_SQL = """WITH d AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER) AS DATE) AS arrival_day,
         epoch_us(ingested_at) - rated_epoch * 1000000 AS delay_us
  FROM rating_log WHERE rated_epoch IS NOT NULL)
SELECT arrival_day, count(*) AS n, count(*) FILTER (WHERE delay_us > 86400000000) AS n_late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1"""
