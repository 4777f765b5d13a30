WITH h AS (SELECT CAST(hour(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS hour
           FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL)
SELECT CAST(r.range AS INTEGER) AS hour, count(h.hour) AS n
FROM range(24) r LEFT JOIN h ON h.hour = r.range GROUP BY 1
