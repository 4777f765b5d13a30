SELECT count(*) AS n, avg(u.rating) AS avg_rating, count(DISTINCT m.title) AS n_titles
FROM rating_log u JOIN movies m USING (movie_id)
WHERE u.rating IS NOT NULL AND u.rated_epoch IS NOT NULL AND contains(m.title, '1995')
