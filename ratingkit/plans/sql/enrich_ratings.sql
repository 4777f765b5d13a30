SELECT r.user_id, r.movie_id, r.rating, r.rated_epoch,
       make_timestamp(r.rated_epoch * 1000000) AS rated_at, r.ingested_at, m.title, m.genres
FROM rating_log r LEFT JOIN movies m USING (movie_id)
