"""DuckDB statements that state what the bias-model jobs return, used to test them.

They fit each model the direct way, one penalty at a time, on the train and
test rows defined in ``splits_sql``.
"""

from ratingkit.plans.data_sql import CURRENT_RATINGS_SQL, RATING_FIELDS
from ratingkit.plans.splits_sql import COLS, FOLDS_CTES, TRAIN_TEST_CTES

_KEYS = """m.genres,
    CAST(hour(make_timestamp(r.rated_epoch * 1000000)) AS INTEGER) AS hour,
    CAST((dayofyear(make_timestamp(r.rated_epoch * 1000000)) - 1) // 7 + 1 AS INTEGER) AS week,
    CAST(year(make_timestamp(r.rated_epoch * 1000000)) AS INTEGER) AS year"""


def _chain(lam: float, p: str) -> str:
    """mu and the movie, user and genres effects with penalty ``lam``, as CTEs prefixed ``p``."""
    return f"""
{p}bi AS (SELECT t.movie_id, sum(t.rating - mu.mu) / (count(*) + {lam}) AS b, count(*) AS n
          FROM trk t, mu GROUP BY t.movie_id),
{p}bu AS (SELECT t.user_id, sum(t.rating - mu.mu - bi.b) / (count(*) + {lam}) AS b, count(*) AS n
          FROM trk t JOIN {p}bi bi USING (movie_id), mu GROUP BY t.user_id),
{p}bg AS (SELECT t.genres, sum(t.rating - mu.mu - bi.b - bu.b) / (count(*) + {lam}) AS b, count(*) AS n
          FROM trk t JOIN {p}bi bi USING (movie_id) JOIN {p}bu bu USING (user_id), mu GROUP BY t.genres)"""


MODEL_CTES = f"""{TRAIN_TEST_CTES},
trk AS (SELECT r.*, {_KEYS} FROM train r LEFT JOIN movies m USING (movie_id)),
tek AS (SELECT r.*, {_KEYS} FROM test r LEFT JOIN movies m USING (movie_id)),
vak AS (SELECT r.*, {_KEYS} FROM validation r LEFT JOIN movies m USING (movie_id)),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM trk),
{_chain(0, "z")},
{_chain(4.75, "r")},
e3 AS (SELECT t.*, t.rating - mu.mu - bi.b - bu.b - bg.b AS e
       FROM trk t JOIN zbi bi USING (movie_id) JOIN zbu bu USING (user_id)
       JOIN zbg bg ON t.genres IS NOT DISTINCT FROM bg.genres, mu),
bh AS (SELECT hour, avg(e) AS b, count(*) AS n FROM e3 GROUP BY hour),
bw AS (SELECT week, avg(e) AS b, count(*) AS n FROM e3 GROUP BY week),
by_ AS (SELECT year, avg(e) AS b, count(*) AS n FROM e3 GROUP BY year)"""


def _rows(p: str, parts: tuple[str, ...], extra: str = "") -> str:
    sel = ["SELECT 'mean' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS bias, n FROM mu"]
    names = {"bi": ("movie", "movie_id"), "bu": ("user", "user_id"), "bg": ("genres", "genres")}
    for part in parts:
        eff, key = names[part]
        sel.append(f"SELECT '{eff}', CAST({key} AS VARCHAR), b, n FROM {p}{part}")
    if extra:
        sel.append(extra)
    return f"WITH {MODEL_CTES}\n" + "\nUNION ALL ".join(sel)


GLOBAL_MEAN_MODEL_SQL = f"""WITH {MODEL_CTES}
SELECT any_value(mu.mu) AS mu, any_value(mu.n) AS n_train, sqrt(avg(power(t.rating - mu.mu, 2))) AS rmse,
       count(*) AS n_test FROM tek t, mu"""

MOVIE_EFFECT_MODEL_SQL = _rows("z", ("bi",))
USER_EFFECT_MODEL_SQL = _rows("z", ("bi", "bu"))
GENRE_EFFECT_MODEL_SQL = _rows("z", ("bi", "bu", "bg"))
HOUR_EFFECT_MODEL_SQL = _rows("z", ("bi", "bu", "bg"), "SELECT 'hour', CAST(hour AS VARCHAR), b, n FROM bh")
WEEK_EFFECT_MODEL_SQL = _rows("z", ("bi", "bu", "bg"), "SELECT 'week', CAST(week AS VARCHAR), b, n FROM bw")
YEAR_EFFECT_MODEL_SQL = _rows("z", ("bi", "bu", "bg"), "SELECT 'year', CAST(year AS VARCHAR), b, n FROM by_")
REGULARIZED_MODEL_SQL = _rows("r", ("bi", "bu", "bg"))

_SCORED = """scored AS (
  SELECT t.rating, mu.mu AS p0, mu.mu + zi.b AS p1, mu.mu + zi.b + zu.b AS p2,
         mu.mu + zi.b + zu.b + zg.b AS p3, mu.mu + zi.b + zu.b + zg.b + bh.b AS p4,
         mu.mu + zi.b + zu.b + zg.b + bw.b AS p5, mu.mu + zi.b + zu.b + zg.b + by_.b AS p6,
         mu.mu + ri.b + ru.b + rg.b AS p7, t.user_id, t.movie_id, t.rated_epoch, t.ingested_at
  FROM tek t CROSS JOIN mu
  LEFT JOIN zbi zi USING (movie_id) LEFT JOIN zbu zu USING (user_id)
  LEFT JOIN zbg zg ON t.genres IS NOT DISTINCT FROM zg.genres
  LEFT JOIN rbi ri USING (movie_id) LEFT JOIN rbu ru USING (user_id)
  LEFT JOIN rbg rg ON t.genres IS NOT DISTINCT FROM rg.genres
  LEFT JOIN bh USING (hour) LEFT JOIN bw USING (week) LEFT JOIN by_ USING (year))"""

SCORE_BIAS_MODELS_SQL = f"WITH {MODEL_CTES},\n{_SCORED}\n" + "\nUNION ALL ".join(
    f"""SELECT {m} AS model,
  CASE WHEN count(*) FILTER (WHERE p{m} IS NULL) = 0 THEN sqrt(avg(power(rating - p{m}, 2))) END AS rmse,
  count(*) AS n, count(*) FILTER (WHERE p{m} IS NULL) AS n_unscored FROM scored"""
    for m in range(8)
)

PREDICT_RATINGS_SQL = f"""WITH {MODEL_CTES},
{_SCORED}
SELECT user_id, movie_id, rating, rated_epoch, ingested_at, p7 AS prediction FROM scored"""

_HOLDOUT_SCORED = """hscored AS (
  SELECT x.split, x.rating,
         mu.mu + coalesce(ri.b, 0) + coalesce(ru.b, 0) + coalesce(rg.b, 0) AS prediction,
         ri.b IS NULL OR ru.b IS NULL OR rg.b IS NULL AS cold
  FROM (SELECT *, 'test' AS split FROM tek UNION ALL SELECT *, 'validation' AS split FROM vak) x
  CROSS JOIN mu
  LEFT JOIN rbi ri ON x.movie_id = ri.movie_id LEFT JOIN rbu ru ON x.user_id = ru.user_id
  LEFT JOIN rbg rg ON x.genres IS NOT DISTINCT FROM rg.genres)"""

EVALUATE_HOLDOUT_SQL = f"""WITH {MODEL_CTES},
{_HOLDOUT_SCORED}
SELECT split, sqrt(avg(power(rating - prediction, 2))) AS rmse, count(*) AS n, count(*) FILTER (WHERE cold) AS n_cold
FROM hscored GROUP BY split"""

CV_CTES = f"""{FOLDS_CTES},
rk AS (SELECT r.*, m.genres FROM repaired r LEFT JOIN movies m USING (movie_id)),
ftr AS (SELECT * FROM rk WHERE role = 'train'),
fte AS (SELECT * FROM rk WHERE role = 'test'),
lams AS (SELECT 2 + 0.25 * range AS lam FROM range(49)),
fmu AS (SELECT cv_fold, avg(rating) AS mu FROM ftr GROUP BY cv_fold),
fbi AS (SELECT t.cv_fold, t.movie_id, sum(t.rating - f.mu) AS s, count(*) AS n
        FROM ftr t JOIN fmu f USING (cv_fold) GROUP BY t.cv_fold, t.movie_id),
fbu AS (SELECT t.cv_fold, l.lam, t.user_id, sum(t.rating - f.mu - bi.s / (bi.n + l.lam)) / (count(*) + l.lam) AS b
        FROM ftr t JOIN fmu f USING (cv_fold) JOIN fbi bi ON bi.cv_fold = t.cv_fold AND bi.movie_id = t.movie_id
        CROSS JOIN lams l GROUP BY t.cv_fold, l.lam, t.user_id),
fbg AS (SELECT t.cv_fold, l.lam, t.genres,
               sum(t.rating - f.mu - bi.s / (bi.n + l.lam) - bu.b) / (count(*) + l.lam) AS b
        FROM ftr t JOIN fmu f USING (cv_fold) JOIN fbi bi ON bi.cv_fold = t.cv_fold AND bi.movie_id = t.movie_id
        CROSS JOIN lams l JOIN fbu bu ON bu.cv_fold = t.cv_fold AND bu.user_id = t.user_id AND bu.lam = l.lam
        GROUP BY t.cv_fold, l.lam, t.genres),
cv AS (SELECT t.cv_fold, l.lam,
              sqrt(avg(power(t.rating - (f.mu + bi.s / (bi.n + l.lam) + bu.b + coalesce(bg.b, 0)), 2))) AS rmse,
              count(*) AS n
       FROM fte t JOIN fmu f USING (cv_fold) JOIN fbi bi ON bi.cv_fold = t.cv_fold AND bi.movie_id = t.movie_id
       CROSS JOIN lams l JOIN fbu bu ON bu.cv_fold = t.cv_fold AND bu.user_id = t.user_id AND bu.lam = l.lam
       LEFT JOIN fbg bg ON bg.cv_fold = t.cv_fold AND bg.lam = l.lam AND t.genres IS NOT DISTINCT FROM bg.genres
       GROUP BY t.cv_fold, l.lam)"""

CROSS_VALIDATE_PENALTY_SQL = f"WITH {CV_CTES} SELECT cv_fold, lam, rmse, n FROM cv"

SELECT_PENALTY_SQL = f"""WITH {CV_CTES},
means AS (SELECT lam, avg(rmse) AS mean_rmse FROM cv GROUP BY lam)
SELECT lam, mean_rmse, row_number() OVER (ORDER BY mean_rmse, lam) = 1 AS is_best FROM means"""

_ZERO_SCORED = """zscored AS (
  SELECT t.user_id, t.rating, mu.mu AS p0, p0 + coalesce(zi.b, 0) AS p1, p1 + coalesce(zu.b, 0) AS p2,
         p2 + coalesce(zg.b, 0) AS p3, p3 + coalesce(bh.b, 0) AS p4, p3 + coalesce(bw.b, 0) AS p5,
         p3 + coalesce(by_.b, 0) AS p6, mu.mu + coalesce(ri.b, 0) + coalesce(ru.b, 0) + coalesce(rg.b, 0) AS p7
  FROM tek t CROSS JOIN mu
  LEFT JOIN zbi zi USING (movie_id) LEFT JOIN zbu zu USING (user_id)
  LEFT JOIN zbg zg ON t.genres IS NOT DISTINCT FROM zg.genres
  LEFT JOIN rbi ri USING (movie_id) LEFT JOIN rbu ru USING (user_id)
  LEFT JOIN rbg rg ON t.genres IS NOT DISTINCT FROM rg.genres
  LEFT JOIN bh USING (hour) LEFT JOIN bw USING (week) LEFT JOIN by_ USING (year))"""

_GAINS = "\nUNION ALL ".join(
    f"SELECT {m} AS model, {parent} AS parent, user_id, power(rating - p{parent}, 2) - power(rating - p{m}, 2) AS d FROM zscored"
    for m, parent in ((1, 0), (2, 1), (3, 2), (4, 3), (5, 3), (6, 3), (7, 3))
)

GAIN_SIGNIFICANCE_SQL = f"""WITH {MODEL_CTES},
{_ZERO_SCORED},
gains AS ({_GAINS}),
centred AS (SELECT *, d - avg(d) OVER (PARTITION BY model) AS c FROM gains),
users AS (SELECT model, parent, user_id, count(*) AS n, sum(d) AS d, sum(c) AS s FROM centred GROUP BY ALL)
SELECT model, parent, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_users, sum(d) / sum(n) AS gain,
       sqrt(sum(s * s)) / sum(n) AS standard_error
FROM users GROUP BY model, parent"""

# The regularized model of the training rows on the rating scale.
_ON_SCALE_CTES = f"""{TRAIN_TEST_CTES},
trk AS (SELECT r.*, m.genres FROM train r LEFT JOIN movies m USING (movie_id) WHERE rating BETWEEN 0.5 AND 5),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM trk),
{_chain(4.75, "r")}"""

NEIGHBOUR_PREDICTIONS_SQL = f"""WITH {_ON_SCALE_CTES},
cells AS (SELECT t.user_id, t.movie_id, avg(t.rating - mu.mu - bi.b - bu.b - bg.b) AS v
          FROM trk t JOIN rbi bi USING (movie_id) JOIN rbu bu USING (user_id)
          JOIN rbg bg ON t.genres IS NOT DISTINCT FROM bg.genres, mu GROUP BY t.user_id, t.movie_id),
similar_pairs AS (SELECT a.movie_id, b.movie_id AS other, sum(a.v * b.v) / sqrt(sum(a.v * a.v) * sum(b.v * b.v)) AS s
          FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id
          HAVING count(*) >= 25 AND sum(a.v * a.v) > 0 AND sum(b.v * b.v) > 0),
wanted AS (SELECT DISTINCT user_id, movie_id FROM test),
sums AS (SELECT w.user_id, w.movie_id, count(*) AS n, sum(p.s * c.v) / (1 + sum(abs(p.s))) AS shift
         FROM wanted w JOIN similar_pairs p USING (movie_id) JOIN cells c ON c.user_id = w.user_id AND c.movie_id = p.other
         GROUP BY w.user_id, w.movie_id)
SELECT t.user_id, t.movie_id, t.rating, t.rated_epoch, coalesce(s.n, 0) AS n_neighbours,
       mu.mu + coalesce(bi.b, 0) + coalesce(bu.b, 0) + coalesce(bg.b, 0) AS bias_prediction,
       mu.mu + coalesce(bi.b, 0) + coalesce(bu.b, 0) + coalesce(bg.b, 0) + coalesce(s.shift, 0) AS prediction
FROM test t CROSS JOIN mu LEFT JOIN movies m ON t.movie_id = m.movie_id
LEFT JOIN rbi bi ON t.movie_id = bi.movie_id LEFT JOIN rbu bu ON t.user_id = bu.user_id
LEFT JOIN rbg bg ON m.genres IS NOT DISTINCT FROM bg.genres
LEFT JOIN sums s ON t.user_id = s.user_id AND t.movie_id = s.movie_id
WHERE t.rating BETWEEN 0.5 AND 5"""

# What evaluate_recommendations returns without the factorized model, whose vectors SQL cannot state.
PLAIN_RECOMMENDATIONS_SQL = f"""WITH {_ON_SCALE_CTES},
known AS (SELECT m.movie_id, count(*) AS popular, any_value(mu.mu + bi.b + bg.b) AS bias
          FROM trk t JOIN movies m USING (movie_id) JOIN rbi bi USING (movie_id)
          JOIN rbg bg ON m.genres IS NOT DISTINCT FROM bg.genres, mu GROUP BY m.movie_id),
liked AS (SELECT DISTINCT user_id, movie_id FROM test SEMI JOIN known USING (movie_id) ANTI JOIN train USING (user_id, movie_id)
          WHERE rating BETWEEN 4 AND 5),
users AS (SELECT user_id, count(*) AS n, coalesce(any_value(bu.b), 0) AS b FROM liked LEFT JOIN rbu bu USING (user_id) GROUP BY user_id),
candidates AS (SELECT u.user_id, k.movie_id, k.popular, round(k.bias + u.b, 9) AS bias
               FROM users u CROSS JOIN known k ANTI JOIN train t ON t.user_id = u.user_id AND t.movie_id = k.movie_id),
ranked AS (SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY popular DESC, movie_id) AS popular,
                  row_number() OVER (PARTITION BY user_id ORDER BY bias DESC, movie_id) AS bias FROM candidates),
lists AS (UNPIVOT ranked ON popular, bias INTO NAME method VALUE position),
hits AS (SELECT user_id, method, count(*) AS hits, sum(1 / log2(position + 1)) AS gain
         FROM lists SEMI JOIN liked USING (user_id, movie_id) WHERE position <= 10 GROUP BY user_id, method),
ideal AS (SELECT range + 1 AS n, sum(1 / log2(range + 2)) OVER (ORDER BY range) AS best FROM range(10)),
scores AS (SELECT m.method, avg(coalesce(hits, 0) / 10) AS "precision", avg(coalesce(hits, 0) / u.n) AS recall,
                  avg(coalesce(gain, 0) / best) AS ndcg,
                  (SELECT count(DISTINCT movie_id) FROM lists WHERE position <= 10 AND method = m.method) / (SELECT count(*) FROM known) AS coverage
           FROM users u CROSS JOIN (VALUES ('popular'), ('bias')) m(method)
           LEFT JOIN hits h ON h.user_id = u.user_id AND h.method = m.method JOIN ideal i ON i.n = least(u.n, 10) GROUP BY m.method),
long AS (UNPIVOT scores ON "precision", recall, ndcg, coverage INTO NAME metric VALUE score)
SELECT metric, (SELECT count(*) FROM users) AS n_users, max(score) FILTER (WHERE method = 'popular') AS popular,
       max(score) FILTER (WHERE method = 'bias') AS bias FROM long GROUP BY metric"""

STREAM_SCORE_RATINGS_SQL = f"""WITH {RATING_FIELDS},
current AS ({CURRENT_RATINGS_SQL}),
trk AS (SELECT r.*, m.genres FROM current r LEFT JOIN movies m USING (movie_id) WHERE rating BETWEEN 0.5 AND 5),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM trk),
{_chain(4.75, "r")},
scored AS (SELECT l.file_name, bu.b IS NULL AS new_user, bi.b IS NULL AS new_movie, d.rating - mu.mu AS e0,
                  e0 - coalesce(bi.b, 0) - coalesce(bu.b, 0) - coalesce(bg.b, 0) AS e
           FROM drop_rows d JOIN rating_lines l USING (line_id) CROSS JOIN mu LEFT JOIN movies m ON d.movie_id = m.movie_id
           LEFT JOIN rbi bi ON d.movie_id = bi.movie_id LEFT JOIN rbu bu ON d.user_id = bu.user_id
           LEFT JOIN rbg bg ON m.genres IS NOT DISTINCT FROM bg.genres)
SELECT file_name, count(*) AS n, count(*) FILTER (WHERE new_user) AS n_new_user, count(*) FILTER (WHERE new_movie) AS n_new_movie,
       avg(e) AS mean_error, sqrt(avg(e * e)) AS rmse, sqrt(avg(e0 * e0)) AS rmse_mean
FROM scored GROUP BY file_name"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["COLS"]
