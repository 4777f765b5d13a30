"""DuckDB statements that state what the ingest, catalog and quality jobs return, used to test them."""

# One leading byte-order mark (U+FEFF) is dropped before trimming.
_BOM = "﻿"

RATING_FIELDS = f"""rl_c AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^{_BOM}', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS s
  FROM rating_lines),
rl_t AS (
  SELECT line_id, s, len(string_split(s, '::')) AS n,
         trim(string_split(s, '::')[1]) AS u, trim(string_split(s, '::')[2]) AS m,
         trim(string_split(s, '::')[3]) AS r, trim(string_split(s, '::')[4]) AS e
  FROM rl_c),
drop_rows AS (
  SELECT line_id, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id,
         TRY_CAST(r AS DOUBLE) AS rating, TRY_CAST(e AS BIGINT) AS rated_epoch
  FROM rl_t
  WHERE s <> '' AND n = 4
    AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
    AND regexp_full_match(r, '[0-9]+(\\.[0-9]+)?')
    AND TRY_CAST(r AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) <= 4102444800)"""

INGEST_RATING_LINES_SQL = f"WITH {RATING_FIELDS} SELECT * FROM drop_rows"

_MOVIE_FIELDS = """ml_b AS (SELECT line_no, regexp_replace(line, '\\r$', '') AS b FROM movie_lines),
ml_1 AS (SELECT line_no, b, strpos(b, '::') AS p1 FROM ml_b),
ml_2 AS (SELECT line_no,
                CASE WHEN p1 = 0 THEN b ELSE substr(b, 1, p1 - 1) END AS f0,
                CASE WHEN p1 = 0 THEN NULL ELSE substr(b, p1 + 2) END AS rest
         FROM ml_1),
parsed_movies AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(trim(f0), '[0-9]+') THEN TRY_CAST(trim(f0) AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM ml_2)"""

INGEST_MOVIE_LINES_SQL = f"WITH {_MOVIE_FIELDS} SELECT * FROM parsed_movies"

UPSERT_MOVIE_CATALOG_SQL = f"""WITH {_MOVIE_FIELDS},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS k
                          FROM parsed_movies WHERE movie_id IS NOT NULL) WHERE k = 1)
SELECT coalesce(l.movie_id, m.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres,
       CASE WHEN l.movie_id IS NOT NULL THEN 'update' ELSE 'catalog' END AS source
FROM movies m FULL OUTER JOIN latest l ON m.movie_id = l.movie_id"""

CURRENT_RATINGS_SQL = """SELECT user_id, movie_id, rating, rated_epoch, ingested_at, n_rows FROM (
  SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
  FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, ingested_at DESC, rating DESC))
WHERE k = 1"""

MERGE_RATING_DROP_SQL = f"""WITH {RATING_FIELDS},
cands AS (
  SELECT user_id, movie_id, rating, rated_epoch, 'log' AS origin, 0 AS o FROM rating_log
  WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
  UNION ALL SELECT user_id, movie_id, rating, rated_epoch, 'drop', 1 FROM drop_rows)
SELECT user_id, movie_id, rating, rated_epoch, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, o DESC, rating DESC) AS k
  FROM cands) WHERE k = 1"""

RATING_QUALITY_REPORT_SQL = """WITH
w AS (SELECT *, min(ingested_at) OVER (PARTITION BY user_id, movie_id, rating, rated_epoch) AS first_at FROM rating_log),
rr AS (SELECT user_id, movie_id FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
       GROUP BY user_id, movie_id HAVING count(DISTINCT (rating, rated_epoch)) > 1)
SELECT 'rows' AS "check", count(*) AS n FROM rating_log
UNION ALL SELECT 'null_rating', count(*) FROM rating_log WHERE rating IS NULL
UNION ALL SELECT 'null_rated_epoch', count(*) FROM rating_log WHERE rated_epoch IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM rating_log
  WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM rating_log
  GROUP BY user_id, movie_id, rating, rated_epoch, ingested_at)
UNION ALL SELECT 'redelivered', count(*) FROM w WHERE ingested_at > first_at
UNION ALL SELECT 'rerated', count(*) FROM rating_log JOIN rr USING (user_id, movie_id)
  WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
UNION ALL SELECT 'unknown_movie', count(*) FROM rating_log WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'late', count(*) FROM rating_log WHERE epoch_us(ingested_at) - rated_epoch * 1000000 > 86400000000"""

_PAST = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

PRIOR_RATING_FEATURES_SQL = f"""WITH events AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_epoch FROM rating_log
  WHERE rating BETWEEN 0.5 AND 5 AND rated_epoch IS NOT NULL)
SELECT e.user_id, e.movie_id, e.rating, e.rated_epoch, m.genres,
       count(*) OVER u AS user_n, avg(e.rating) OVER u AS user_avg,
       count(*) OVER i AS movie_n, avg(e.rating) OVER i AS movie_avg,
       count(*) OVER g AS genres_n, avg(e.rating) OVER g AS genres_avg
FROM events e LEFT JOIN movies m ON e.movie_id = m.movie_id
WINDOW u AS (PARTITION BY e.user_id ORDER BY e.rated_epoch {_PAST}),
       i AS (PARTITION BY e.movie_id ORDER BY e.rated_epoch {_PAST}),
       g AS (PARTITION BY m.genres ORDER BY e.rated_epoch {_PAST})"""
