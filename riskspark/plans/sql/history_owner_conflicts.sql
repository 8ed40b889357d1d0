-- History rows whose stated customer is not an owner of their loan in previous_application.
SELECT 'pos_cash_balance' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE l.k IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE l.k IS NOT NULL AND o.p IS NULL) AS BIGINT) AS conflict_rows,
       CAST(count(DISTINCT h.SK_ID_PREV) FILTER (WHERE l.k IS NOT NULL AND o.p IS NULL) AS BIGINT) AS conflict_loans
FROM pos_cash_balance h
LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application WHERE SK_ID_PREV IS NOT NULL) l ON h.SK_ID_PREV = l.k
LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS p, SK_ID_CURR AS c FROM previous_application
           WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL) o ON h.SK_ID_PREV = o.p AND h.SK_ID_CURR = o.c
UNION ALL
SELECT 'installments_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE l.k IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE l.k IS NOT NULL AND o.p IS NULL) AS BIGINT) AS conflict_rows,
       CAST(count(DISTINCT h.SK_ID_PREV) FILTER (WHERE l.k IS NOT NULL AND o.p IS NULL) AS BIGINT) AS conflict_loans
FROM installments_payments h
LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application WHERE SK_ID_PREV IS NOT NULL) l ON h.SK_ID_PREV = l.k
LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS p, SK_ID_CURR AS c FROM previous_application
           WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL) o ON h.SK_ID_PREV = o.p AND h.SK_ID_CURR = o.c
UNION ALL
SELECT 'credit_card_balance' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE l.k IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE l.k IS NOT NULL AND o.p IS NULL) AS BIGINT) AS conflict_rows,
       CAST(count(DISTINCT h.SK_ID_PREV) FILTER (WHERE l.k IS NOT NULL AND o.p IS NULL) AS BIGINT) AS conflict_loans
FROM credit_card_balance h
LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS k FROM previous_application WHERE SK_ID_PREV IS NOT NULL) l ON h.SK_ID_PREV = l.k
LEFT JOIN (SELECT DISTINCT SK_ID_PREV AS p, SK_ID_CURR AS c FROM previous_application
           WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL) o ON h.SK_ID_PREV = o.p AND h.SK_ID_CURR = o.c
