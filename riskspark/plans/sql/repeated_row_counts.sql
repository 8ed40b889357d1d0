-- Rows, distinct rows (NULL equal to NULL) and repeated rows per table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
SELECT 'application' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM application) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM application)) AS distinct_rows
UNION ALL
SELECT 'bureau' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM bureau) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM bureau)) AS distinct_rows
UNION ALL
SELECT 'bureau_balance' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM bureau_balance) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM bureau_balance)) AS distinct_rows
UNION ALL
SELECT 'previous_application' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM previous_application) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM previous_application)) AS distinct_rows
UNION ALL
SELECT 'pos_cash_balance' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM pos_cash_balance) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS distinct_rows
UNION ALL
SELECT 'installments_payments' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM installments_payments) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM installments_payments)) AS distinct_rows
UNION ALL
SELECT 'credit_card_balance' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM credit_card_balance) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS distinct_rows
UNION ALL
SELECT 'score_requests' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM score_requests) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM score_requests)) AS distinct_rows
) r
