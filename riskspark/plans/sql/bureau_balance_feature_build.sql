-- Bureau balance features per owner, a mean of per-credit means.
WITH c AS (
  SELECT SK_ID_BUREAU,
    CAST(count(MONTHS_BALANCE) AS BIGINT) AS bb_months_count,
    min(MONTHS_BALANCE) AS bb_months_min,
    max(MONTHS_BALANCE) AS bb_months_max,
    CAST(max(sev) AS INTEGER) AS bb_status_max,
    avg(sev) AS bb_status_mean
  FROM (SELECT SK_ID_BUREAU, MONTHS_BALANCE,
               CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) ELSE 0 END AS sev
        FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL) s
  GROUP BY SK_ID_BUREAU
), j AS (
  SELECT b.SK_ID_CURR, c.* EXCLUDE (SK_ID_BUREAU)
  FROM bureau b LEFT JOIN c ON b.SK_ID_BUREAU = c.SK_ID_BUREAU
  WHERE b.SK_ID_CURR IS NOT NULL AND b.SK_ID_BUREAU IS NOT NULL
)
SELECT SK_ID_CURR,
    CAST(count(bb_months_count) AS BIGINT) AS bb_credits_count,
    max(bb_status_max) AS bb_status_max,
    avg(bb_status_mean) AS bb_status_mean,
    min(bb_months_min) AS bb_months_min,
    max(bb_months_max) AS bb_months_max
FROM j GROUP BY SK_ID_CURR
