SELECT CAST(hour(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS hour, avg(rating) AS avg_rating, count(*) AS n
FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY 1
