WITH u AS (SELECT * FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL),
t AS (SELECT m.title FROM u JOIN movies m USING (movie_id)),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(1980, 2010))
SELECT y.year, count(t.title) AS n
FROM y LEFT JOIN t ON contains(t.title, CAST(y.year AS VARCHAR))
GROUP BY y.year
