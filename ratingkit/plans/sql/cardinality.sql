SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_rows
FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
