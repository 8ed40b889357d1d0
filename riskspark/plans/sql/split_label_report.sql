-- Size, positives and label shares per split: holdout ceil(0.30 N), test ceil(0.50 holdout),
-- each cut shared out by largest remainder (ties to label 0).
WITH c AS (SELECT CAST(count(*) FILTER (WHERE TARGET = 0) AS BIGINT) AS n0,
                  CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS n1
           FROM application WHERE TARGET IN (0, 1)),
h AS (SELECT n0, n1, n0 + n1 AS n, (3 * (n0 + n1) + 9) // 10 AS hold FROM c),
h2 AS (SELECT *, (n0 * hold) // n AS f0, (n0 * hold) % n AS r0, (n1 * hold) // n AS f1, (n1 * hold) % n AS r1 FROM h),
h3 AS (SELECT *, f0 + CASE WHEN hold - f0 - f1 = 1 AND r0 >= r1 THEN 1 ELSE 0 END AS h0 FROM h2),
t AS (SELECT *, hold - h0 AS h1, (hold + 1) // 2 AS test FROM h3),
t2 AS (SELECT *, (h0 * test) // hold AS g0, (h0 * test) % hold AS q0,
              (h1 * test) // hold AS g1, (h1 * test) % hold AS q1 FROM t),
t3 AS (SELECT *, g0 + CASE WHEN test - g0 - g1 = 1 AND q0 >= q1 THEN 1 ELSE 0 END AS t0 FROM t2),
s AS (SELECT 'train' AS split, n0 - h0 AS neg, n1 - h1 AS pos FROM t3
      UNION ALL SELECT 'valid', h0 - t0, h1 - (test - t0) FROM t3
      UNION ALL SELECT 'test', t0, test - t0 FROM t3)
SELECT split, CAST(neg + pos AS BIGINT) AS size, CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives,
       pos / (neg + pos) AS share_1, neg / (neg + pos) AS share_0
FROM s
