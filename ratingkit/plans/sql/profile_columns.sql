WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE user_id IS NULL) AS m_user,
         count(*) FILTER (WHERE movie_id IS NULL) AS m_movie,
         count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS m_rating,
         count(*) FILTER (WHERE rated_epoch IS NULL) AS m_epoch,
         count(*) FILTER (WHERE ingested_at IS NULL) AS m_ingested
  FROM rating_log)
SELECT 'user_id' AS "column", 'bigint' AS data_type, n AS n_rows, m_user AS n_missing FROM c
UNION ALL SELECT 'movie_id', 'bigint', n, m_movie FROM c
UNION ALL SELECT 'rating', 'double', n, m_rating FROM c
UNION ALL SELECT 'rated_epoch', 'bigint', n, m_epoch FROM c
UNION ALL SELECT 'ingested_at', 'timestamp', n, m_ingested FROM c
