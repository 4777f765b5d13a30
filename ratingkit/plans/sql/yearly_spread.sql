WITH u AS (SELECT * FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL),
o AS (SELECT round_even(avg(rating), 2) AS overall_average FROM u),
y AS (SELECT CAST(year(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS year,
             round_even(avg(rating), 2) AS average, count(*) AS n
      FROM u GROUP BY 1)
SELECT year, average, n, overall_average, average - overall_average AS spread FROM y, o
