SELECT CAST((dayofyear(make_timestamp(rated_epoch * 1000000)) - 1) // 7 + 1 AS INTEGER) AS week,
       avg(rating) AS avg_rating, count(*) AS n
FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY 1
