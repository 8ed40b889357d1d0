-- Exact median (mean of the two middle values) of finite values of each numeric column over labelled applicants.
WITH fit AS (SELECT * FROM application WHERE TARGET IN (0, 1))
SELECT 'CNT_CHILDREN' AS "column", CAST(count(CAST(CNT_CHILDREN AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(CNT_CHILDREN AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", CAST(count(CASE WHEN isnan(AMT_INCOME_TOTAL) OR isinf(AMT_INCOME_TOTAL) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(AMT_INCOME_TOTAL) OR isinf(AMT_INCOME_TOTAL) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'AMT_CREDIT' AS "column", CAST(count(CASE WHEN isnan(AMT_CREDIT) OR isinf(AMT_CREDIT) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(AMT_CREDIT) OR isinf(AMT_CREDIT) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", CAST(count(CASE WHEN isnan(AMT_ANNUITY) OR isinf(AMT_ANNUITY) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(AMT_ANNUITY) OR isinf(AMT_ANNUITY) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", CAST(count(CASE WHEN isnan(AMT_GOODS_PRICE) OR isinf(AMT_GOODS_PRICE) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(AMT_GOODS_PRICE) OR isinf(AMT_GOODS_PRICE) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", CAST(count(CASE WHEN isnan(REGION_POPULATION_RELATIVE) OR isinf(REGION_POPULATION_RELATIVE) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(REGION_POPULATION_RELATIVE) OR isinf(REGION_POPULATION_RELATIVE) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", CAST(count(CAST(DAYS_BIRTH AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(DAYS_BIRTH AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", CAST(count(CAST(DAYS_EMPLOYED AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", CAST(count(CASE WHEN isnan(DAYS_REGISTRATION) OR isinf(DAYS_REGISTRATION) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(DAYS_REGISTRATION) OR isinf(DAYS_REGISTRATION) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", CAST(count(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", CAST(count(CASE WHEN isnan(OWN_CAR_AGE) OR isinf(OWN_CAR_AGE) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(OWN_CAR_AGE) OR isinf(OWN_CAR_AGE) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", CAST(count(CAST(FLAG_MOBIL AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_MOBIL AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS "column", CAST(count(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS "column", CAST(count(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_PHONE' AS "column", CAST(count(CAST(FLAG_PHONE AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_PHONE AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", CAST(count(CAST(FLAG_EMAIL AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_EMAIL AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", CAST(count(CASE WHEN isnan(CNT_FAM_MEMBERS) OR isinf(CNT_FAM_MEMBERS) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(CNT_FAM_MEMBERS) OR isinf(CNT_FAM_MEMBERS) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", CAST(count(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", CAST(count(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS "column", CAST(count(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", CAST(count(CASE WHEN isnan(EXT_SOURCE_1) OR isinf(EXT_SOURCE_1) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(EXT_SOURCE_1) OR isinf(EXT_SOURCE_1) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", CAST(count(CASE WHEN isnan(EXT_SOURCE_2) OR isinf(EXT_SOURCE_2) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(EXT_SOURCE_2) OR isinf(EXT_SOURCE_2) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", CAST(count(CASE WHEN isnan(EXT_SOURCE_3) OR isinf(EXT_SOURCE_3) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(EXT_SOURCE_3) OR isinf(EXT_SOURCE_3) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", CAST(count(CASE WHEN isnan(APARTMENTS_AVG) OR isinf(APARTMENTS_AVG) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(APARTMENTS_AVG) OR isinf(APARTMENTS_AVG) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'APARTMENTS_MODE' AS "column", CAST(count(CASE WHEN isnan(APARTMENTS_MODE) OR isinf(APARTMENTS_MODE) THEN NULL ELSE CAST(APARTMENTS_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(APARTMENTS_MODE) OR isinf(APARTMENTS_MODE) THEN NULL ELSE CAST(APARTMENTS_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'APARTMENTS_MEDI' AS "column", CAST(count(CASE WHEN isnan(APARTMENTS_MEDI) OR isinf(APARTMENTS_MEDI) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(APARTMENTS_MEDI) OR isinf(APARTMENTS_MEDI) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS "column", CAST(count(CASE WHEN isnan(BASEMENTAREA_AVG) OR isinf(BASEMENTAREA_AVG) THEN NULL ELSE CAST(BASEMENTAREA_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(BASEMENTAREA_AVG) OR isinf(BASEMENTAREA_AVG) THEN NULL ELSE CAST(BASEMENTAREA_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS "column", CAST(count(CASE WHEN isnan(BASEMENTAREA_MODE) OR isinf(BASEMENTAREA_MODE) THEN NULL ELSE CAST(BASEMENTAREA_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(BASEMENTAREA_MODE) OR isinf(BASEMENTAREA_MODE) THEN NULL ELSE CAST(BASEMENTAREA_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS "column", CAST(count(CASE WHEN isnan(BASEMENTAREA_MEDI) OR isinf(BASEMENTAREA_MEDI) THEN NULL ELSE CAST(BASEMENTAREA_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(BASEMENTAREA_MEDI) OR isinf(BASEMENTAREA_MEDI) THEN NULL ELSE CAST(BASEMENTAREA_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS "column", CAST(count(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) OR isinf(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) OR isinf(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MODE' AS "column", CAST(count(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) OR isinf(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) OR isinf(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS "column", CAST(count(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) OR isinf(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) OR isinf(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS "column", CAST(count(CASE WHEN isnan(YEARS_BUILD_AVG) OR isinf(YEARS_BUILD_AVG) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(YEARS_BUILD_AVG) OR isinf(YEARS_BUILD_AVG) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS "column", CAST(count(CASE WHEN isnan(YEARS_BUILD_MODE) OR isinf(YEARS_BUILD_MODE) THEN NULL ELSE CAST(YEARS_BUILD_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(YEARS_BUILD_MODE) OR isinf(YEARS_BUILD_MODE) THEN NULL ELSE CAST(YEARS_BUILD_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS "column", CAST(count(CASE WHEN isnan(YEARS_BUILD_MEDI) OR isinf(YEARS_BUILD_MEDI) THEN NULL ELSE CAST(YEARS_BUILD_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(YEARS_BUILD_MEDI) OR isinf(YEARS_BUILD_MEDI) THEN NULL ELSE CAST(YEARS_BUILD_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'COMMONAREA_AVG' AS "column", CAST(count(CASE WHEN isnan(COMMONAREA_AVG) OR isinf(COMMONAREA_AVG) THEN NULL ELSE CAST(COMMONAREA_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(COMMONAREA_AVG) OR isinf(COMMONAREA_AVG) THEN NULL ELSE CAST(COMMONAREA_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'COMMONAREA_MODE' AS "column", CAST(count(CASE WHEN isnan(COMMONAREA_MODE) OR isinf(COMMONAREA_MODE) THEN NULL ELSE CAST(COMMONAREA_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(COMMONAREA_MODE) OR isinf(COMMONAREA_MODE) THEN NULL ELSE CAST(COMMONAREA_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'COMMONAREA_MEDI' AS "column", CAST(count(CASE WHEN isnan(COMMONAREA_MEDI) OR isinf(COMMONAREA_MEDI) THEN NULL ELSE CAST(COMMONAREA_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(COMMONAREA_MEDI) OR isinf(COMMONAREA_MEDI) THEN NULL ELSE CAST(COMMONAREA_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'ELEVATORS_AVG' AS "column", CAST(count(CASE WHEN isnan(ELEVATORS_AVG) OR isinf(ELEVATORS_AVG) THEN NULL ELSE CAST(ELEVATORS_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(ELEVATORS_AVG) OR isinf(ELEVATORS_AVG) THEN NULL ELSE CAST(ELEVATORS_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'ELEVATORS_MODE' AS "column", CAST(count(CASE WHEN isnan(ELEVATORS_MODE) OR isinf(ELEVATORS_MODE) THEN NULL ELSE CAST(ELEVATORS_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(ELEVATORS_MODE) OR isinf(ELEVATORS_MODE) THEN NULL ELSE CAST(ELEVATORS_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'ELEVATORS_MEDI' AS "column", CAST(count(CASE WHEN isnan(ELEVATORS_MEDI) OR isinf(ELEVATORS_MEDI) THEN NULL ELSE CAST(ELEVATORS_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(ELEVATORS_MEDI) OR isinf(ELEVATORS_MEDI) THEN NULL ELSE CAST(ELEVATORS_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'ENTRANCES_AVG' AS "column", CAST(count(CASE WHEN isnan(ENTRANCES_AVG) OR isinf(ENTRANCES_AVG) THEN NULL ELSE CAST(ENTRANCES_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(ENTRANCES_AVG) OR isinf(ENTRANCES_AVG) THEN NULL ELSE CAST(ENTRANCES_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'ENTRANCES_MODE' AS "column", CAST(count(CASE WHEN isnan(ENTRANCES_MODE) OR isinf(ENTRANCES_MODE) THEN NULL ELSE CAST(ENTRANCES_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(ENTRANCES_MODE) OR isinf(ENTRANCES_MODE) THEN NULL ELSE CAST(ENTRANCES_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'ENTRANCES_MEDI' AS "column", CAST(count(CASE WHEN isnan(ENTRANCES_MEDI) OR isinf(ENTRANCES_MEDI) THEN NULL ELSE CAST(ENTRANCES_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(ENTRANCES_MEDI) OR isinf(ENTRANCES_MEDI) THEN NULL ELSE CAST(ENTRANCES_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLOORSMAX_AVG' AS "column", CAST(count(CASE WHEN isnan(FLOORSMAX_AVG) OR isinf(FLOORSMAX_AVG) THEN NULL ELSE CAST(FLOORSMAX_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(FLOORSMAX_AVG) OR isinf(FLOORSMAX_AVG) THEN NULL ELSE CAST(FLOORSMAX_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLOORSMAX_MODE' AS "column", CAST(count(CASE WHEN isnan(FLOORSMAX_MODE) OR isinf(FLOORSMAX_MODE) THEN NULL ELSE CAST(FLOORSMAX_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(FLOORSMAX_MODE) OR isinf(FLOORSMAX_MODE) THEN NULL ELSE CAST(FLOORSMAX_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS "column", CAST(count(CASE WHEN isnan(FLOORSMAX_MEDI) OR isinf(FLOORSMAX_MEDI) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(FLOORSMAX_MEDI) OR isinf(FLOORSMAX_MEDI) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'LIVINGAREA_AVG' AS "column", CAST(count(CASE WHEN isnan(LIVINGAREA_AVG) OR isinf(LIVINGAREA_AVG) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(LIVINGAREA_AVG) OR isinf(LIVINGAREA_AVG) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'LIVINGAREA_MODE' AS "column", CAST(count(CASE WHEN isnan(LIVINGAREA_MODE) OR isinf(LIVINGAREA_MODE) THEN NULL ELSE CAST(LIVINGAREA_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(LIVINGAREA_MODE) OR isinf(LIVINGAREA_MODE) THEN NULL ELSE CAST(LIVINGAREA_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'LIVINGAREA_MEDI' AS "column", CAST(count(CASE WHEN isnan(LIVINGAREA_MEDI) OR isinf(LIVINGAREA_MEDI) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(LIVINGAREA_MEDI) OR isinf(LIVINGAREA_MEDI) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'NONLIVINGAREA_AVG' AS "column", CAST(count(CASE WHEN isnan(NONLIVINGAREA_AVG) OR isinf(NONLIVINGAREA_AVG) THEN NULL ELSE CAST(NONLIVINGAREA_AVG AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(NONLIVINGAREA_AVG) OR isinf(NONLIVINGAREA_AVG) THEN NULL ELSE CAST(NONLIVINGAREA_AVG AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'NONLIVINGAREA_MODE' AS "column", CAST(count(CASE WHEN isnan(NONLIVINGAREA_MODE) OR isinf(NONLIVINGAREA_MODE) THEN NULL ELSE CAST(NONLIVINGAREA_MODE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(NONLIVINGAREA_MODE) OR isinf(NONLIVINGAREA_MODE) THEN NULL ELSE CAST(NONLIVINGAREA_MODE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'NONLIVINGAREA_MEDI' AS "column", CAST(count(CASE WHEN isnan(NONLIVINGAREA_MEDI) OR isinf(NONLIVINGAREA_MEDI) THEN NULL ELSE CAST(NONLIVINGAREA_MEDI AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(NONLIVINGAREA_MEDI) OR isinf(NONLIVINGAREA_MEDI) THEN NULL ELSE CAST(NONLIVINGAREA_MEDI AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", CAST(count(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isinf(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isinf(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", CAST(count(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) OR isinf(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) OR isinf(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", CAST(count(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) OR isinf(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) OR isinf(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS "column", CAST(count(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", CAST(count(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS "column", CAST(count(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) AS BIGINT) AS n_values, CAST(median(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) AS DOUBLE) AS median FROM fit
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", CAST(count(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) OR isinf(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS BIGINT) AS n_values, CAST(median(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) OR isinf(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS DOUBLE) AS median FROM fit
