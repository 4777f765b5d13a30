WITH p AS (SELECT movie_id, CAST(count(*) AS DOUBLE) AS x, avg(rating) AS y FROM rating_log
           WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL GROUP BY movie_id),
s AS (SELECT min(x) AS lo, max(x) AS hi, floor(0.75 * count(*)) AS m FROM p),
g AS (SELECT r.range AS gi, s.lo + r.range * (s.hi - s.lo) / 79 AS g FROM range(80) r, s),
d AS (SELECT g.gi, g.g, p.x, p.y, abs(p.x - g.g) AS dist FROM g, p),
c AS (SELECT gi, dist, sum(1) OVER (PARTITION BY gi ORDER BY dist ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM d),
h AS (SELECT c.gi, greatest(min(c.dist), 1e-12) AS h FROM c, s WHERE c.cum >= s.m GROUP BY c.gi),
w AS (SELECT d.gi, d.g, (d.x - d.g) / h.h AS dd, d.y FROM d JOIN h USING (gi)),
ww AS (SELECT gi, g, dd, y, CASE WHEN abs(dd) < 1 THEN pow(1 - pow(abs(dd), 3), 3) ELSE 0.0 END AS w FROM w),
mo AS (SELECT gi, g,
         sum(w) AS s0, sum(w * dd) AS s1, sum(w * dd * dd) AS s2, sum(w * pow(dd, 3)) AS s3, sum(w * pow(dd, 4)) AS s4,
         sum(w * y) AS t0, sum(w * dd * y) AS t1, sum(w * dd * dd * y) AS t2
       FROM ww GROUP BY gi, g),
dt AS (SELECT gi, g, s0, t0,
         s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
         t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS det0
       FROM mo)
SELECT CAST(gi + 1 AS INTEGER) AS position, g AS x,
       CASE WHEN abs(det) <= 1e-12 * pow(s0, 3) THEN (CASE WHEN s0 = 0 THEN NULL ELSE t0 / s0 END) ELSE det0 / det END AS fitted
FROM dt
