-- POS/cash features per owner through previous_application.
WITH l AS (
  SELECT SK_ID_PREV,
    CAST(count(MONTHS_BALANCE) AS BIGINT) AS pos_months_count,
    min(MONTHS_BALANCE) AS pos_months_min,
    max(MONTHS_BALANCE) AS pos_months_max,
    avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS pos_late_ratio,
    max(SK_DPD) AS pos_late_days_max
  FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL
  GROUP BY SK_ID_PREV
), j AS (
  SELECT p.SK_ID_CURR, l.* EXCLUDE (SK_ID_PREV)
  FROM previous_application p LEFT JOIN l ON p.SK_ID_PREV = l.SK_ID_PREV
  WHERE p.SK_ID_CURR IS NOT NULL AND p.SK_ID_PREV IS NOT NULL
)
SELECT SK_ID_CURR,
    CAST(count(pos_months_count) AS BIGINT) AS pos_prev_count,
    avg(pos_late_ratio) AS pos_late_ratio,
    max(pos_late_days_max) AS pos_late_days_max,
    min(pos_months_min) AS pos_months_min,
    max(pos_months_max) AS pos_months_max
FROM j GROUP BY SK_ID_CURR
