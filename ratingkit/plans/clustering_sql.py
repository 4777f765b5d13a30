"""DuckDB statements that state what the clustering jobs return, where SQL can state it.

The tree, its cut and k-means are checked by the tests against a direct
implementation and by their defining laws instead.
"""

CORE_CTES = """cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_epoch DESC, ingested_at DESC, rating DESC) AS k
    FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL) WHERE k = 1),
mc AS (SELECT movie_id, count(*) AS n FROM cur GROUP BY movie_id),
core_movies AS (SELECT movie_id FROM mc WHERE n >= (SELECT min(n) FROM (SELECT n FROM mc ORDER BY n DESC LIMIT 25))),
on_core AS (SELECT cur.movie_id, cur.user_id, cur.rating FROM cur JOIN core_movies USING (movie_id)),
core_users AS (SELECT user_id FROM on_core GROUP BY user_id HAVING count(*) >= 25),
core AS (SELECT o.movie_id, o.user_id, o.rating FROM on_core o JOIN core_users USING (user_id)),
v1 AS (SELECT movie_id, user_id, rating - avg(rating) OVER (PARTITION BY user_id) AS v1 FROM core),
centered AS (SELECT movie_id, user_id, v1 - avg(v1) OVER (PARTITION BY movie_id) AS value FROM v1),
sds AS (SELECT user_id, stddev_samp(value) AS sd FROM centered GROUP BY user_id),
hv AS (SELECT CAST(row_number() OVER (ORDER BY sd DESC, user_id) AS INTEGER) AS position, user_id, sd
       FROM (SELECT * FROM sds WHERE sd IS NOT NULL ORDER BY sd DESC, user_id LIMIT 25))"""

POPULAR_CORE_SQL = f"WITH {CORE_CTES} SELECT movie_id, user_id, rating FROM core"

DOUBLE_CENTER_SQL = f"WITH {CORE_CTES} SELECT movie_id, user_id, value FROM centered"

MOVIE_LABELS_SQL = f"""WITH {CORE_CTES},
ids AS (SELECT DISTINCT movie_id FROM core),
t AS (SELECT ids.movie_id, m.title,
             CASE WHEN strpos(m.title, ': Episode') > 0
                  THEN substr(m.title, 1, strpos(m.title, ': Episode') - 1) || substr(m.title, strpos(m.title, ': Episode') + 9)
                  ELSE m.title END AS s
      FROM ids LEFT JOIN movies m ON ids.movie_id = m.movie_id)
SELECT movie_id, CASE WHEN length(s) > 20 THEN substr(s, 1, 17) || '...' ELSE s END AS label FROM t"""

MOVIE_DISTANCES_SQL = f"""WITH {CORE_CTES},
ids AS (SELECT DISTINCT movie_id FROM centered),
u AS (SELECT count(DISTINCT user_id) AS n FROM centered),
s AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
             sum((a.value - b.value) * (a.value - b.value)) AS ss
      FROM centered a JOIN centered b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY 1, 2)
SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, CAST(coalesce(s.n_common, 0) AS BIGINT) AS n_common,
       CASE WHEN s.n_common > 0 THEN sqrt(s.ss * (SELECT n FROM u) / s.n_common) END AS distance
FROM ids x JOIN ids y ON x.movie_id < y.movie_id
LEFT JOIN s ON s.movie_a = x.movie_id AND s.movie_b = y.movie_id"""

HIGH_VARIANCE_USERS_SQL = f"WITH {CORE_CTES} SELECT position, user_id, sd FROM hv"

HEATMAP_CELLS_SQL = f"""WITH {CORE_CTES},
x AS (SELECT c.* FROM centered c JOIN hv USING (user_id)),
st AS (SELECT movie_id, avg(value) AS m, stddev_samp(value) AS s FROM x GROUP BY movie_id)
SELECT x.movie_id, x.user_id, CASE WHEN st.s IS NOT NULL AND st.s <> 0 THEN (x.value - st.m) / st.s END AS z
FROM x JOIN st USING (movie_id)"""
