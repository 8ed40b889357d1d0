-- Grain of each key column of the secondary tables: rows, distinct keys, NULL keys, rows per key, top five keys.
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_CURR) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_CURR) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_CURR AS v, CAST(count(*) AS BIGINT) AS n FROM bureau WHERE SK_ID_CURR IS NOT NULL
              GROUP BY SK_ID_CURR ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_BUREAU) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_BUREAU) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_BUREAU) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_BUREAU AS v, CAST(count(*) AS BIGINT) AS n FROM bureau WHERE SK_ID_BUREAU IS NOT NULL
              GROUP BY SK_ID_BUREAU ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_BUREAU) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_BUREAU) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_BUREAU) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_BUREAU AS v, CAST(count(*) AS BIGINT) AS n FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL
              GROUP BY SK_ID_BUREAU ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_CURR) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_CURR) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_CURR AS v, CAST(count(*) AS BIGINT) AS n FROM previous_application WHERE SK_ID_CURR IS NOT NULL
              GROUP BY SK_ID_CURR ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_PREV) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_PREV) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_PREV AS v, CAST(count(*) AS BIGINT) AS n FROM previous_application WHERE SK_ID_PREV IS NOT NULL
              GROUP BY SK_ID_PREV ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_PREV) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_PREV) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_PREV AS v, CAST(count(*) AS BIGINT) AS n FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL
              GROUP BY SK_ID_PREV ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_PREV) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_PREV) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_PREV AS v, CAST(count(*) AS BIGINT) AS n FROM installments_payments WHERE SK_ID_PREV IS NOT NULL
              GROUP BY SK_ID_PREV ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS n_unique, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(DISTINCT SK_ID_PREV) = 0 THEN NULL ELSE count(*) / count(DISTINCT SK_ID_PREV) END AS avg_rows_per_key,
       (SELECT coalesce(list({'key': v, 'count': n} ORDER BY n DESC, v), [])
        FROM (SELECT SK_ID_PREV AS v, CAST(count(*) AS BIGINT) AS n FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL
              GROUP BY SK_ID_PREV ORDER BY n DESC, v LIMIT 5)) AS top_5_key_counts
FROM credit_card_balance
