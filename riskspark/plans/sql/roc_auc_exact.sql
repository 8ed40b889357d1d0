-- Exact ROC-AUC of the fixed applicant score, ties counted half.
WITH s AS (SELECT CAST(TARGET AS INTEGER) AS y, 1.0 - coalesce(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END, 0.5) AS score FROM application WHERE TARGET IN (0, 1)),
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) AS roc_auc
FROM c
