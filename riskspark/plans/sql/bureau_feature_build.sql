-- Bureau features per owner: mean, max and sum of six measures, credit count, debt-to-credit ratio.
WITH b AS (
  SELECT SK_ID_CURR,
    CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
    CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT,
    CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE,
    CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE,
    DAYS_CREDIT,
    CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE
  FROM bureau WHERE SK_ID_CURR IS NOT NULL
), g AS (
  SELECT SK_ID_CURR,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM)) THEN NULL ELSE avg(AMT_CREDIT_SUM) END AS bureau_AMT_CREDIT_SUM_mean,
    max(AMT_CREDIT_SUM) AS bureau_AMT_CREDIT_SUM_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM), 0) AS DOUBLE) AS bureau_AMT_CREDIT_SUM_sum,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM_DEBT)) THEN NULL ELSE avg(AMT_CREDIT_SUM_DEBT) END AS bureau_AMT_CREDIT_SUM_DEBT_mean,
    max(AMT_CREDIT_SUM_DEBT) AS bureau_AMT_CREDIT_SUM_DEBT_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS DOUBLE) AS bureau_AMT_CREDIT_SUM_DEBT_sum,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM_OVERDUE)) THEN NULL ELSE avg(AMT_CREDIT_SUM_OVERDUE) END AS bureau_AMT_CREDIT_SUM_OVERDUE_mean,
    max(AMT_CREDIT_SUM_OVERDUE) AS bureau_AMT_CREDIT_SUM_OVERDUE_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS DOUBLE) AS bureau_AMT_CREDIT_SUM_OVERDUE_sum,
    CASE WHEN isnan(avg(AMT_CREDIT_MAX_OVERDUE)) THEN NULL ELSE avg(AMT_CREDIT_MAX_OVERDUE) END AS bureau_AMT_CREDIT_MAX_OVERDUE_mean,
    max(AMT_CREDIT_MAX_OVERDUE) AS bureau_AMT_CREDIT_MAX_OVERDUE_max,
    CAST(coalesce(sum(AMT_CREDIT_MAX_OVERDUE), 0) AS DOUBLE) AS bureau_AMT_CREDIT_MAX_OVERDUE_sum,
    CASE WHEN isnan(avg(DAYS_CREDIT)) THEN NULL ELSE avg(DAYS_CREDIT) END AS bureau_DAYS_CREDIT_mean,
    max(DAYS_CREDIT) AS bureau_DAYS_CREDIT_max,
    CAST(coalesce(sum(DAYS_CREDIT), 0) AS BIGINT) AS bureau_DAYS_CREDIT_sum,
    CASE WHEN isnan(avg(DAYS_CREDIT_ENDDATE)) THEN NULL ELSE avg(DAYS_CREDIT_ENDDATE) END AS bureau_DAYS_CREDIT_ENDDATE_mean,
    max(DAYS_CREDIT_ENDDATE) AS bureau_DAYS_CREDIT_ENDDATE_max,
    CAST(coalesce(sum(DAYS_CREDIT_ENDDATE), 0) AS DOUBLE) AS bureau_DAYS_CREDIT_ENDDATE_sum,
    CAST(count(*) AS BIGINT) AS bureau_credit_count
  FROM b GROUP BY SK_ID_CURR
)
SELECT *, CASE WHEN bureau_AMT_CREDIT_SUM_DEBT_sum IS NULL OR bureau_AMT_CREDIT_SUM_sum IS NULL THEN NULL WHEN bureau_AMT_CREDIT_SUM_sum <> 0 THEN bureau_AMT_CREDIT_SUM_DEBT_sum / bureau_AMT_CREDIT_SUM_sum WHEN bureau_AMT_CREDIT_SUM_DEBT_sum > 0 THEN CAST('inf' AS DOUBLE) WHEN bureau_AMT_CREDIT_SUM_DEBT_sum < 0 THEN CAST('-inf' AS DOUBLE) ELSE NULL END AS bureau_debt_to_credit_ratio
FROM g
