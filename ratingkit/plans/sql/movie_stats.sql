SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating
FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY movie_id
