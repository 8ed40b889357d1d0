-- Credit-card figures per card: months, utilization, late share, worst days past due.
SELECT SK_ID_PREV,
    CAST(count(MONTHS_BALANCE) AS BIGINT) AS cc_months_count,
    CASE WHEN isnan(avg(u)) THEN NULL ELSE avg(u) END AS cc_utilization_mean,
    max(u) AS cc_utilization_max,
    avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS cc_late_ratio,
    max(SK_DPD) AS cc_late_days_max
  FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
               CASE WHEN bal IS NULL OR lim IS NULL THEN NULL WHEN lim <> 0 THEN bal / lim WHEN bal > 0 THEN CAST('inf' AS DOUBLE) WHEN bal < 0 THEN CAST('-inf' AS DOUBLE) ELSE NULL END AS u
        FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD,
                     CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS bal,
                     CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS lim
              FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL) c) s
  GROUP BY SK_ID_PREV
