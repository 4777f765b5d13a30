"""DuckDB statements that state what the split jobs return, used to test them.

Each split is written the direct way: a window over the whole stratum.  The
jobs compute the same ranks with bucketed offsets instead.  The statements are
built from shared common table expressions, one per stage of the chain.
"""


def _strata(src: str, dst: str) -> str:
    """Rows of ``src`` with their rating stratum, as ``dst``."""
    return f"""
{dst}_q AS (SELECT min(rating) AS lo, quantile_cont(rating, 0.25) AS q1,
                quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3 FROM {src}),
{dst}_c AS (SELECT DISTINCT q FROM (SELECT unnest([q1, q2, q3]) AS q, lo FROM {dst}_q) WHERE q > lo),
{dst} AS (SELECT s.*, CAST((SELECT count(*) FROM {dst}_c WHERE s.rating > {dst}_c.q) AS INTEGER) AS stratum
          FROM {src} s)"""


def _ranked(src: str, dst: str, purpose: str, seed: int) -> str:
    return f"""
{dst} AS (SELECT *,
    row_number() OVER (PARTITION BY stratum ORDER BY
        md5(concat('{purpose}:{seed}:', CAST(user_id AS VARCHAR), ':', CAST(movie_id AS VARCHAR))),
        rated_epoch, rating, ingested_at) - 1 AS rnk,
    count(*) OVER (PARTITION BY stratum) AS sz
  FROM {src})"""


USABLE = "usable AS (SELECT * FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL)"

COLS = "user_id, movie_id, rating, rated_epoch, ingested_at"

HOLDOUT_CTES = f"""{USABLE},
{_strata("usable", "hs")},
{_ranked("hs", "hr", "holdout", 1)},
hf AS (SELECT *, rnk * 10 < sz AS held FROM hr),
hk AS (SELECT * FROM hf WHERE NOT held),
holdout AS (SELECT {COLS},
    CASE WHEN held AND user_id IN (SELECT user_id FROM hk) AND movie_id IN (SELECT movie_id FROM hk)
         THEN 'validation' ELSE 'dev' END AS split FROM hf),
dev AS (SELECT {COLS} FROM holdout WHERE split = 'dev'),
validation AS (SELECT {COLS} FROM holdout WHERE split = 'validation')"""

TRAIN_TEST_CTES = f"""{HOLDOUT_CTES},
{_strata("dev", "ts")},
{_ranked("ts", "tr", "test", 1)},
tf AS (SELECT *, rnk * 5 < sz AS held FROM tr),
tk AS (SELECT * FROM tf WHERE NOT held),
train_test AS (
  SELECT {COLS}, 'train' AS split FROM tk
  UNION ALL
  SELECT {COLS}, 'test' AS split FROM tf
  WHERE held AND user_id IN (SELECT user_id FROM tk) AND movie_id IN (SELECT movie_id FROM tk)),
train AS (SELECT {COLS} FROM train_test WHERE split = 'train'),
test AS (SELECT {COLS} FROM train_test WHERE split = 'test')"""

FOLDS_CTES = f"""{TRAIN_TEST_CTES},
{_strata("train", "fs")},
{_ranked("fs", "fr", "fold", 1)},
folds AS (SELECT {COLS}, CAST(rnk % 5 AS INTEGER) AS fold FROM fr),
fu AS (SELECT user_id, min(fold) = max(fold) AS uc FROM folds GROUP BY user_id),
fm AS (SELECT movie_id, min(fold) = max(fold) AS mc FROM folds GROUP BY movie_id),
folds_cold AS (SELECT f.*, fu.uc OR fm.mc AS cold FROM folds f JOIN fu USING (user_id) JOIN fm USING (movie_id)),
repaired AS (
  SELECT {COLS}, fold, CAST(c.range AS INTEGER) AS cv_fold,
         CASE WHEN fold = c.range AND NOT cold THEN 'test' ELSE 'train' END AS role
  FROM folds_cold, range(5) c)"""

STRATIFIED_SPLIT_SQL = f"""WITH {USABLE},
{_strata("usable", "hs")},
{_ranked("hs", "hr", "holdout", 1)}
SELECT {COLS}, stratum, rnk * 10 < sz AS held FROM hr"""

HOLDOUT_SPLIT_SQL = f"WITH {HOLDOUT_CTES} SELECT * FROM holdout"

HOLDOUT_YEARLY_REPORT_SQL = f"""WITH {HOLDOUT_CTES},
o AS (SELECT round_even(avg(rating), 2) AS overall_average FROM dev),
y AS (SELECT CAST(year(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS year,
             round_even(avg(rating), 2) AS average, count(*) AS n FROM dev GROUP BY 1)
SELECT year, average, n, overall_average, average - overall_average AS spread FROM y, o"""

TRAIN_TEST_SPLIT_SQL = f"WITH {TRAIN_TEST_CTES} SELECT * FROM train_test"

STRATIFIED_FOLDS_SQL = f"WITH {FOLDS_CTES} SELECT * FROM folds"

REPAIR_FOLDS_SQL = f"WITH {FOLDS_CTES} SELECT * FROM repaired"
