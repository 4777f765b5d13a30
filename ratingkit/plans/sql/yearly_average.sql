WITH u AS (SELECT * FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL),
o AS (SELECT avg(rating) AS overall FROM u)
SELECT CAST(year(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS year,
       avg(rating) AS avg_rating, count(*) AS n, any_value(o.overall) AS overall
FROM u, o GROUP BY 1
