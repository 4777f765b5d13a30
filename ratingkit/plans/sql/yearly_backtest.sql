WITH rated AS (
  SELECT l.user_id, l.movie_id, l.rating, m.genres, CAST(year(make_timestamp(l.rated_epoch * 1000000)) AS INT) AS y
  FROM rating_log l LEFT JOIN movies m USING (movie_id) WHERE l.rating IS NOT NULL AND l.rated_epoch IS NOT NULL),
years AS (SELECT DISTINCT y AS year FROM rated WHERE y > (SELECT min(y) FROM rated)),
train AS (SELECT years.year, r.* FROM years JOIN rated r ON r.y < years.year),
mu AS (SELECT year, avg(rating) AS mu, count(*) AS n_train FROM train GROUP BY year),
bi AS (SELECT year, movie_id, sum(rating - mu) / (count(*) + 4.75) AS i FROM train JOIN mu USING (year) GROUP BY year, movie_id),
bu AS (SELECT year, user_id, sum(rating - mu - i) / (count(*) + 4.75) AS u
       FROM train JOIN mu USING (year) JOIN bi USING (year, movie_id) GROUP BY year, user_id),
bg AS (SELECT year, genres, sum(rating - mu - i - u) / (count(*) + 4.75) AS g
       FROM train JOIN mu USING (year) JOIN bi USING (year, movie_id) JOIN bu USING (year, user_id) GROUP BY year, genres)
SELECT mu.year, n_train, count(*) AS n, count(*) FILTER (u IS NULL) AS n_new_user, count(*) FILTER (i IS NULL) AS n_new_movie,
       sqrt(avg(power(rating - mu - coalesce(i, 0) - coalesce(u, 0) - coalesce(g, 0), 2))) AS rmse,
       sqrt(avg(power(rating - mu, 2))) AS rmse_mean
FROM mu JOIN rated r ON r.y = mu.year
LEFT JOIN bi ON bi.year = mu.year AND bi.movie_id = r.movie_id
LEFT JOIN bu ON bu.year = mu.year AND bu.user_id = r.user_id
LEFT JOIN bg ON bg.year = mu.year AND bg.genres IS NOT DISTINCT FROM r.genres
GROUP BY mu.year, n_train
