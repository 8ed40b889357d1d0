-- Previous-application features per owner: mean, max and sum of three measures, application count.
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
    CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION,
    CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
    DAYS_DECISION
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
    CASE WHEN isnan(avg(AMT_APPLICATION)) THEN NULL ELSE avg(AMT_APPLICATION) END AS prev_AMT_APPLICATION_mean,
    max(AMT_APPLICATION) AS prev_AMT_APPLICATION_max,
    CAST(coalesce(sum(AMT_APPLICATION), 0) AS DOUBLE) AS prev_AMT_APPLICATION_sum,
    CASE WHEN isnan(avg(AMT_CREDIT)) THEN NULL ELSE avg(AMT_CREDIT) END AS prev_AMT_CREDIT_mean,
    max(AMT_CREDIT) AS prev_AMT_CREDIT_max,
    CAST(coalesce(sum(AMT_CREDIT), 0) AS DOUBLE) AS prev_AMT_CREDIT_sum,
    CASE WHEN isnan(avg(DAYS_DECISION)) THEN NULL ELSE avg(DAYS_DECISION) END AS prev_DAYS_DECISION_mean,
    max(DAYS_DECISION) AS prev_DAYS_DECISION_max,
    CAST(coalesce(sum(DAYS_DECISION), 0) AS BIGINT) AS prev_DAYS_DECISION_sum,
    CAST(count(SK_ID_PREV) AS BIGINT) AS prev_app_count
FROM p GROUP BY SK_ID_CURR
