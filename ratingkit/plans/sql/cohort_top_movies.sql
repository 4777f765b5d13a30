WITH c AS (
  SELECT u.movie_id, any_value(m.title) AS title, count(*) AS n, avg(u.rating) AS avg_rating
  FROM rating_log u JOIN movies m USING (movie_id)
  WHERE u.rating IS NOT NULL AND u.rated_epoch IS NOT NULL AND contains(m.title, '1995')
  GROUP BY u.movie_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS position, movie_id, title, n, avg_rating
FROM c ORDER BY n DESC, movie_id LIMIT 5
