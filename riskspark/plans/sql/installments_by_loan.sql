-- Installment figures per loan: dated payments, late share, delay, payment gap.
SELECT SK_ID_PREV,
    CAST(count(delay) AS BIGINT) AS inst_count,
    avg(CASE WHEN delay > 0 THEN 1 ELSE 0 END) AS inst_late_ratio,
    max(delay) AS inst_late_days_max,
    CASE WHEN isnan(avg(delay)) THEN NULL ELSE avg(delay) END AS inst_late_days_mean,
    CASE WHEN isnan(avg(gap)) THEN NULL ELSE avg(gap) END AS inst_payment_diff_mean
  FROM (SELECT SK_ID_PREV,
               CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END - CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS delay,
               CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END - CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS gap
        FROM installments_payments WHERE SK_ID_PREV IS NOT NULL) s
  GROUP BY SK_ID_PREV
