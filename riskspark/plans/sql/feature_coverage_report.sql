-- Per feature family: applicants with no parent rows, parent rows but no history, and history.
SELECT 'bureau' AS family, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NULL) AS BIGINT) AS no_parent,
       CAST(NULL AS BIGINT) AS parent_without_history,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL) AS BIGINT) AS with_history
FROM application a LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL) po ON a.SK_ID_CURR = po.SK_ID_CURR
UNION ALL
SELECT 'bureau_balance' AS family, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NULL) AS BIGINT) AS no_parent,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NULL) AS BIGINT) AS parent_without_history,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NOT NULL) AS BIGINT) AS with_history
FROM application a LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL) po ON a.SK_ID_CURR = po.SK_ID_CURR
LEFT JOIN (SELECT DISTINCT p.SK_ID_CURR FROM bureau p
           WHERE p.SK_ID_CURR IS NOT NULL AND p.SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL)) wh
  ON a.SK_ID_CURR = wh.SK_ID_CURR
UNION ALL
SELECT 'previous' AS family, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NULL) AS BIGINT) AS no_parent,
       CAST(NULL AS BIGINT) AS parent_without_history,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL) AS BIGINT) AS with_history
FROM application a LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL) po ON a.SK_ID_CURR = po.SK_ID_CURR
UNION ALL
SELECT 'pos_cash' AS family, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NULL) AS BIGINT) AS no_parent,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NULL) AS BIGINT) AS parent_without_history,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NOT NULL) AS BIGINT) AS with_history
FROM application a LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL) po ON a.SK_ID_CURR = po.SK_ID_CURR
LEFT JOIN (SELECT DISTINCT p.SK_ID_CURR FROM previous_application p
           WHERE p.SK_ID_CURR IS NOT NULL AND p.SK_ID_PREV IN (SELECT SK_ID_PREV FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL)) wh
  ON a.SK_ID_CURR = wh.SK_ID_CURR
UNION ALL
SELECT 'installments' AS family, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NULL) AS BIGINT) AS no_parent,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NULL) AS BIGINT) AS parent_without_history,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NOT NULL) AS BIGINT) AS with_history
FROM application a LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL) po ON a.SK_ID_CURR = po.SK_ID_CURR
LEFT JOIN (SELECT DISTINCT p.SK_ID_CURR FROM previous_application p
           WHERE p.SK_ID_CURR IS NOT NULL AND p.SK_ID_PREV IN (SELECT SK_ID_PREV FROM installments_payments WHERE SK_ID_PREV IS NOT NULL)) wh
  ON a.SK_ID_CURR = wh.SK_ID_CURR
UNION ALL
SELECT 'credit_card' AS family, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NULL) AS BIGINT) AS no_parent,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NULL) AS BIGINT) AS parent_without_history,
       CAST(count(*) FILTER (WHERE po.SK_ID_CURR IS NOT NULL AND wh.SK_ID_CURR IS NOT NULL) AS BIGINT) AS with_history
FROM application a LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL) po ON a.SK_ID_CURR = po.SK_ID_CURR
LEFT JOIN (SELECT DISTINCT p.SK_ID_CURR FROM previous_application p
           WHERE p.SK_ID_CURR IS NOT NULL AND p.SK_ID_PREV IN (SELECT SK_ID_PREV FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL)) wh
  ON a.SK_ID_CURR = wh.SK_ID_CURR
