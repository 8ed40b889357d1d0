-- History and loan rows whose parent key is absent from the parent table.
SELECT 'bureau_balance' AS child_table, 'SK_ID_BUREAU' AS key, 'bureau' AS parent_table,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.SK_ID_BUREAU IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.SK_ID_BUREAU) FILTER (WHERE x.SK_ID_BUREAU IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE x.SK_ID_BUREAU IS NULL) AS BIGINT) AS null_key_rows
FROM bureau_balance x LEFT JOIN (SELECT DISTINCT SK_ID_BUREAU AS k FROM bureau WHERE SK_ID_BUREAU IS NOT NULL) pk ON x.SK_ID_BUREAU = pk.k
UNION ALL
SELECT 'pos_cash_balance' AS child_table, 'SK_ID_PREV' AS key, 'previous_application' AS parent_table,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.SK_ID_PREV IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.SK_ID_PREV) FILTER (WHERE x.SK_ID_PREV IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE x.SK_ID_PREV IS NULL) AS BIGINT) AS null_key_rows
FROM pos_cash_balance x LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application WHERE SK_ID_PREV IS NOT NULL) pk ON x.SK_ID_PREV = pk.k
UNION ALL
SELECT 'installments_payments' AS child_table, 'SK_ID_PREV' AS key, 'previous_application' AS parent_table,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.SK_ID_PREV IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.SK_ID_PREV) FILTER (WHERE x.SK_ID_PREV IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE x.SK_ID_PREV IS NULL) AS BIGINT) AS null_key_rows
FROM installments_payments x LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application WHERE SK_ID_PREV IS NOT NULL) pk ON x.SK_ID_PREV = pk.k
UNION ALL
SELECT 'credit_card_balance' AS child_table, 'SK_ID_PREV' AS key, 'previous_application' AS parent_table,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.SK_ID_PREV IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.SK_ID_PREV) FILTER (WHERE x.SK_ID_PREV IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE x.SK_ID_PREV IS NULL) AS BIGINT) AS null_key_rows
FROM credit_card_balance x LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application WHERE SK_ID_PREV IS NOT NULL) pk ON x.SK_ID_PREV = pk.k
UNION ALL
SELECT 'bureau' AS child_table, 'SK_ID_CURR' AS key, 'application' AS parent_table,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.SK_ID_CURR IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.SK_ID_CURR) FILTER (WHERE x.SK_ID_CURR IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE x.SK_ID_CURR IS NULL) AS BIGINT) AS null_key_rows
FROM bureau x LEFT JOIN (SELECT DISTINCT SK_ID_CURR AS k FROM application WHERE SK_ID_CURR IS NOT NULL) pk ON x.SK_ID_CURR = pk.k
UNION ALL
SELECT 'previous_application' AS child_table, 'SK_ID_CURR' AS key, 'application' AS parent_table,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.SK_ID_CURR IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.SK_ID_CURR) FILTER (WHERE x.SK_ID_CURR IS NOT NULL AND pk.k IS NULL) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE x.SK_ID_CURR IS NULL) AS BIGINT) AS null_key_rows
FROM previous_application x LEFT JOIN (SELECT DISTINCT SK_ID_CURR AS k FROM application WHERE SK_ID_CURR IS NOT NULL) pk ON x.SK_ID_CURR = pk.k
