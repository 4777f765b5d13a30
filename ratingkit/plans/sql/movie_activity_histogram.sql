WITH x AS (SELECT log10(count(*)) AS x FROM rating_log
           WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY movie_id),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS k, (max(x) - min(x)) / 29 AS w FROM x),
b AS (SELECT CAST(ceil(x.x / s.w - 0.5) AS BIGINT) AS bin FROM x, s WHERE s.w > 0),
r AS (SELECT range AS bin FROM range(
        (SELECT CAST(ceil(lo / w - 0.5) AS BIGINT) FROM s WHERE w > 0),
        (SELECT CAST(ceil(hi / w - 0.5) AS BIGINT) + 1 FROM s WHERE w > 0)))
SELECT r.bin, (r.bin - 0.5) * s.w AS lo, (r.bin + 0.5) * s.w AS hi,
       (SELECT count(*) FROM b WHERE b.bin = r.bin) AS n
FROM r, s
UNION ALL
SELECT 0, lo, lo, k FROM s WHERE w = 0
