SELECT CAST(year(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS year, rating, count(*) AS n
FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
GROUP BY 1, 2
