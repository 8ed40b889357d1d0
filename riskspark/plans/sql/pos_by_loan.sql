-- POS/cash figures per loan: months, month range, late share, worst days past due.
SELECT SK_ID_PREV,
    CAST(count(MONTHS_BALANCE) AS BIGINT) AS pos_months_count,
    min(MONTHS_BALANCE) AS pos_months_min,
    max(MONTHS_BALANCE) AS pos_months_max,
    avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS pos_late_ratio,
    max(SK_DPD) AS pos_late_days_max
  FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL
  GROUP BY SK_ID_PREV
