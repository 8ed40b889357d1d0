-- Count and share of applicants per known label, ranked by count then label.
WITH c AS (SELECT TARGET AS label, count(*) AS n FROM application WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT label, CAST(n AS BIGINT) AS count, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank
FROM c
