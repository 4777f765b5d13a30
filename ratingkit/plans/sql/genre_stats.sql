WITH per_movie AS (
  SELECT movie_id, count(*) AS n, sum(rating) AS s
  FROM rating_log WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY movie_id),
mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, lower(trim(unnest(string_split(coalesce(genres, ''), '|')))) AS g FROM movies)
  WHERE g <> '' AND g <> '(none)')
SELECT genre, count(*) AS n_movies, sum(n) AS n_ratings, sum(s) / sum(n) AS avg_rating
FROM per_movie JOIN mg USING (movie_id) GROUP BY genre
