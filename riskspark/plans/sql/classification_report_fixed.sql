-- Class report of the fixed score at threshold 0.5.
WITH s AS (SELECT CAST(TARGET AS INTEGER) AS y, CASE WHEN 1.0 - coalesce(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END, 0.5) >= 0.5 THEN 1 ELSE 0 END AS p
           FROM application WHERE TARGET IN (0, 1)),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE y = 0 AND p = 0) AS tp0, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp1,
             count(*) FILTER (WHERE p = 0) AS pp0, count(*) FILTER (WHERE p = 1) AS pp1,
             count(*) FILTER (WHERE y = 0) AS s0, count(*) FILTER (WHERE y = 1) AS s1 FROM s),
m AS (SELECT *, CASE WHEN pp0 = 0 THEN 0.0 ELSE tp0 / pp0 END AS p0, CASE WHEN s0 = 0 THEN 0.0 ELSE tp0 / s0 END AS r0, CASE WHEN pp1 = 0 THEN 0.0 ELSE tp1 / pp1 END AS p1, CASE WHEN s1 = 0 THEN 0.0 ELSE tp1 / s1 END AS r1 FROM c),
f AS (SELECT *, CASE WHEN (p0 + r0) = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0, CASE WHEN (p1 + r1) = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CASE WHEN n = 0 THEN 0.0 ELSE (tp0 + tp1) / n END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, CAST(n AS BIGINT) FROM f
