-- Balanced (n / (2 n_label)) and fixed 1:5 row weights per label over applicants with a known label.
WITH c AS (SELECT CAST(TARGET AS TINYINT) AS label, count(*) AS n FROM application WHERE TARGET IN (0, 1) GROUP BY TARGET)
SELECT 'balanced' AS scheme, label, CAST(n AS BIGINT) AS rows, (SELECT sum(n) FROM c) / (2.0 * n) AS weight FROM c
UNION ALL
SELECT 'fixed', label, CAST(n AS BIGINT), CASE WHEN label = 0 THEN 1.0 ELSE 5.0 END FROM c
