-- Rows beyond the first per key value; NULL keys form one group.
SELECT table_name, key, rows, distinct_keys, rows - distinct_keys AS duplicate_rows
FROM (
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_BUREAU) + max(CASE WHEN SK_ID_BUREAU IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_BUREAU) + max(CASE WHEN SK_ID_BUREAU IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) + max(CASE WHEN SK_ID_PREV IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) + max(CASE WHEN SK_ID_PREV IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) + max(CASE WHEN SK_ID_PREV IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT SK_ID_PREV) + max(CASE WHEN SK_ID_PREV IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys
FROM credit_card_balance
) d
