-- Bureau balance per credit: months of history, month range, worst and mean delay severity.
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
