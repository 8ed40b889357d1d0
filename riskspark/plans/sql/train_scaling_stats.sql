-- Mean and population deviation (1 when 0) of each numeric column after median filling, over labelled applicants.
WITH fit AS (SELECT * FROM application WHERE TARGET IN (0, 1)),
med AS (SELECT
  median(CAST(CNT_CHILDREN AS DOUBLE)) AS md_0,
  median(CASE WHEN isnan(AMT_INCOME_TOTAL) OR isinf(AMT_INCOME_TOTAL) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END) AS md_1,
  median(CASE WHEN isnan(AMT_CREDIT) OR isinf(AMT_CREDIT) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END) AS md_2,
  median(CASE WHEN isnan(AMT_ANNUITY) OR isinf(AMT_ANNUITY) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END) AS md_3,
  median(CASE WHEN isnan(AMT_GOODS_PRICE) OR isinf(AMT_GOODS_PRICE) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END) AS md_4,
  median(CASE WHEN isnan(REGION_POPULATION_RELATIVE) OR isinf(REGION_POPULATION_RELATIVE) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END) AS md_5,
  median(CAST(DAYS_BIRTH AS DOUBLE)) AS md_6,
  median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS md_7,
  median(CASE WHEN isnan(DAYS_REGISTRATION) OR isinf(DAYS_REGISTRATION) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END) AS md_8,
  median(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS md_9,
  median(CASE WHEN isnan(OWN_CAR_AGE) OR isinf(OWN_CAR_AGE) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END) AS md_10,
  median(CAST(FLAG_MOBIL AS DOUBLE)) AS md_11,
  median(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS md_12,
  median(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS md_13,
  median(CAST(FLAG_PHONE AS DOUBLE)) AS md_14,
  median(CAST(FLAG_EMAIL AS DOUBLE)) AS md_15,
  median(CASE WHEN isnan(CNT_FAM_MEMBERS) OR isinf(CNT_FAM_MEMBERS) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END) AS md_16,
  median(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS md_17,
  median(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS md_18,
  median(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) AS md_19,
  median(CASE WHEN isnan(EXT_SOURCE_1) OR isinf(EXT_SOURCE_1) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END) AS md_20,
  median(CASE WHEN isnan(EXT_SOURCE_2) OR isinf(EXT_SOURCE_2) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END) AS md_21,
  median(CASE WHEN isnan(EXT_SOURCE_3) OR isinf(EXT_SOURCE_3) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END) AS md_22,
  median(CASE WHEN isnan(APARTMENTS_AVG) OR isinf(APARTMENTS_AVG) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END) AS md_23,
  median(CASE WHEN isnan(APARTMENTS_MODE) OR isinf(APARTMENTS_MODE) THEN NULL ELSE CAST(APARTMENTS_MODE AS DOUBLE) END) AS md_24,
  median(CASE WHEN isnan(APARTMENTS_MEDI) OR isinf(APARTMENTS_MEDI) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END) AS md_25,
  median(CASE WHEN isnan(BASEMENTAREA_AVG) OR isinf(BASEMENTAREA_AVG) THEN NULL ELSE CAST(BASEMENTAREA_AVG AS DOUBLE) END) AS md_26,
  median(CASE WHEN isnan(BASEMENTAREA_MODE) OR isinf(BASEMENTAREA_MODE) THEN NULL ELSE CAST(BASEMENTAREA_MODE AS DOUBLE) END) AS md_27,
  median(CASE WHEN isnan(BASEMENTAREA_MEDI) OR isinf(BASEMENTAREA_MEDI) THEN NULL ELSE CAST(BASEMENTAREA_MEDI AS DOUBLE) END) AS md_28,
  median(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) OR isinf(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE) END) AS md_29,
  median(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) OR isinf(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) END) AS md_30,
  median(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) OR isinf(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END) AS md_31,
  median(CASE WHEN isnan(YEARS_BUILD_AVG) OR isinf(YEARS_BUILD_AVG) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END) AS md_32,
  median(CASE WHEN isnan(YEARS_BUILD_MODE) OR isinf(YEARS_BUILD_MODE) THEN NULL ELSE CAST(YEARS_BUILD_MODE AS DOUBLE) END) AS md_33,
  median(CASE WHEN isnan(YEARS_BUILD_MEDI) OR isinf(YEARS_BUILD_MEDI) THEN NULL ELSE CAST(YEARS_BUILD_MEDI AS DOUBLE) END) AS md_34,
  median(CASE WHEN isnan(COMMONAREA_AVG) OR isinf(COMMONAREA_AVG) THEN NULL ELSE CAST(COMMONAREA_AVG AS DOUBLE) END) AS md_35,
  median(CASE WHEN isnan(COMMONAREA_MODE) OR isinf(COMMONAREA_MODE) THEN NULL ELSE CAST(COMMONAREA_MODE AS DOUBLE) END) AS md_36,
  median(CASE WHEN isnan(COMMONAREA_MEDI) OR isinf(COMMONAREA_MEDI) THEN NULL ELSE CAST(COMMONAREA_MEDI AS DOUBLE) END) AS md_37,
  median(CASE WHEN isnan(ELEVATORS_AVG) OR isinf(ELEVATORS_AVG) THEN NULL ELSE CAST(ELEVATORS_AVG AS DOUBLE) END) AS md_38,
  median(CASE WHEN isnan(ELEVATORS_MODE) OR isinf(ELEVATORS_MODE) THEN NULL ELSE CAST(ELEVATORS_MODE AS DOUBLE) END) AS md_39,
  median(CASE WHEN isnan(ELEVATORS_MEDI) OR isinf(ELEVATORS_MEDI) THEN NULL ELSE CAST(ELEVATORS_MEDI AS DOUBLE) END) AS md_40,
  median(CASE WHEN isnan(ENTRANCES_AVG) OR isinf(ENTRANCES_AVG) THEN NULL ELSE CAST(ENTRANCES_AVG AS DOUBLE) END) AS md_41,
  median(CASE WHEN isnan(ENTRANCES_MODE) OR isinf(ENTRANCES_MODE) THEN NULL ELSE CAST(ENTRANCES_MODE AS DOUBLE) END) AS md_42,
  median(CASE WHEN isnan(ENTRANCES_MEDI) OR isinf(ENTRANCES_MEDI) THEN NULL ELSE CAST(ENTRANCES_MEDI AS DOUBLE) END) AS md_43,
  median(CASE WHEN isnan(FLOORSMAX_AVG) OR isinf(FLOORSMAX_AVG) THEN NULL ELSE CAST(FLOORSMAX_AVG AS DOUBLE) END) AS md_44,
  median(CASE WHEN isnan(FLOORSMAX_MODE) OR isinf(FLOORSMAX_MODE) THEN NULL ELSE CAST(FLOORSMAX_MODE AS DOUBLE) END) AS md_45,
  median(CASE WHEN isnan(FLOORSMAX_MEDI) OR isinf(FLOORSMAX_MEDI) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END) AS md_46,
  median(CASE WHEN isnan(LIVINGAREA_AVG) OR isinf(LIVINGAREA_AVG) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END) AS md_47,
  median(CASE WHEN isnan(LIVINGAREA_MODE) OR isinf(LIVINGAREA_MODE) THEN NULL ELSE CAST(LIVINGAREA_MODE AS DOUBLE) END) AS md_48,
  median(CASE WHEN isnan(LIVINGAREA_MEDI) OR isinf(LIVINGAREA_MEDI) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END) AS md_49,
  median(CASE WHEN isnan(NONLIVINGAREA_AVG) OR isinf(NONLIVINGAREA_AVG) THEN NULL ELSE CAST(NONLIVINGAREA_AVG AS DOUBLE) END) AS md_50,
  median(CASE WHEN isnan(NONLIVINGAREA_MODE) OR isinf(NONLIVINGAREA_MODE) THEN NULL ELSE CAST(NONLIVINGAREA_MODE AS DOUBLE) END) AS md_51,
  median(CASE WHEN isnan(NONLIVINGAREA_MEDI) OR isinf(NONLIVINGAREA_MEDI) THEN NULL ELSE CAST(NONLIVINGAREA_MEDI AS DOUBLE) END) AS md_52,
  median(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isinf(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS md_53,
  median(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) OR isinf(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END) AS md_54,
  median(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) OR isinf(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END) AS md_55,
  median(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS md_56,
  median(CAST(FLAG_DOCUMENT_3 AS DOUBLE)) AS md_57,
  median(CAST(FLAG_DOCUMENT_12 AS DOUBLE)) AS md_58,
  median(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) OR isinf(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END) AS md_59
  FROM fit)
SELECT 'CNT_CHILDREN' AS "column", avg(coalesce(CAST(CNT_CHILDREN AS DOUBLE), md_0)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(CNT_CHILDREN AS DOUBLE), md_0)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(CNT_CHILDREN AS DOUBLE), md_0)) END AS scale FROM fit, med WHERE md_0 IS NOT NULL GROUP BY md_0
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", avg(coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) OR isinf(AMT_INCOME_TOTAL) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END, md_1)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) OR isinf(AMT_INCOME_TOTAL) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END, md_1)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) OR isinf(AMT_INCOME_TOTAL) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END, md_1)) END AS scale FROM fit, med WHERE md_1 IS NOT NULL GROUP BY md_1
UNION ALL
SELECT 'AMT_CREDIT' AS "column", avg(coalesce(CASE WHEN isnan(AMT_CREDIT) OR isinf(AMT_CREDIT) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END, md_2)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(AMT_CREDIT) OR isinf(AMT_CREDIT) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END, md_2)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(AMT_CREDIT) OR isinf(AMT_CREDIT) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END, md_2)) END AS scale FROM fit, med WHERE md_2 IS NOT NULL GROUP BY md_2
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", avg(coalesce(CASE WHEN isnan(AMT_ANNUITY) OR isinf(AMT_ANNUITY) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END, md_3)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(AMT_ANNUITY) OR isinf(AMT_ANNUITY) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END, md_3)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(AMT_ANNUITY) OR isinf(AMT_ANNUITY) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END, md_3)) END AS scale FROM fit, med WHERE md_3 IS NOT NULL GROUP BY md_3
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", avg(coalesce(CASE WHEN isnan(AMT_GOODS_PRICE) OR isinf(AMT_GOODS_PRICE) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END, md_4)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(AMT_GOODS_PRICE) OR isinf(AMT_GOODS_PRICE) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END, md_4)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(AMT_GOODS_PRICE) OR isinf(AMT_GOODS_PRICE) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END, md_4)) END AS scale FROM fit, med WHERE md_4 IS NOT NULL GROUP BY md_4
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", avg(coalesce(CASE WHEN isnan(REGION_POPULATION_RELATIVE) OR isinf(REGION_POPULATION_RELATIVE) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END, md_5)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(REGION_POPULATION_RELATIVE) OR isinf(REGION_POPULATION_RELATIVE) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END, md_5)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(REGION_POPULATION_RELATIVE) OR isinf(REGION_POPULATION_RELATIVE) THEN NULL ELSE CAST(REGION_POPULATION_RELATIVE AS DOUBLE) END, md_5)) END AS scale FROM fit, med WHERE md_5 IS NOT NULL GROUP BY md_5
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", avg(coalesce(CAST(DAYS_BIRTH AS DOUBLE), md_6)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(DAYS_BIRTH AS DOUBLE), md_6)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(DAYS_BIRTH AS DOUBLE), md_6)) END AS scale FROM fit, med WHERE md_6 IS NOT NULL GROUP BY md_6
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", avg(coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), md_7)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), md_7)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), md_7)) END AS scale FROM fit, med WHERE md_7 IS NOT NULL GROUP BY md_7
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", avg(coalesce(CASE WHEN isnan(DAYS_REGISTRATION) OR isinf(DAYS_REGISTRATION) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END, md_8)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(DAYS_REGISTRATION) OR isinf(DAYS_REGISTRATION) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END, md_8)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(DAYS_REGISTRATION) OR isinf(DAYS_REGISTRATION) THEN NULL ELSE CAST(DAYS_REGISTRATION AS DOUBLE) END, md_8)) END AS scale FROM fit, med WHERE md_8 IS NOT NULL GROUP BY md_8
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", avg(coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), md_9)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), md_9)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), md_9)) END AS scale FROM fit, med WHERE md_9 IS NOT NULL GROUP BY md_9
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", avg(coalesce(CASE WHEN isnan(OWN_CAR_AGE) OR isinf(OWN_CAR_AGE) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END, md_10)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(OWN_CAR_AGE) OR isinf(OWN_CAR_AGE) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END, md_10)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(OWN_CAR_AGE) OR isinf(OWN_CAR_AGE) THEN NULL ELSE CAST(OWN_CAR_AGE AS DOUBLE) END, md_10)) END AS scale FROM fit, med WHERE md_10 IS NOT NULL GROUP BY md_10
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", avg(coalesce(CAST(FLAG_MOBIL AS DOUBLE), md_11)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_MOBIL AS DOUBLE), md_11)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_MOBIL AS DOUBLE), md_11)) END AS scale FROM fit, med WHERE md_11 IS NOT NULL GROUP BY md_11
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS "column", avg(coalesce(CAST(FLAG_EMP_PHONE AS DOUBLE), md_12)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_EMP_PHONE AS DOUBLE), md_12)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_EMP_PHONE AS DOUBLE), md_12)) END AS scale FROM fit, med WHERE md_12 IS NOT NULL GROUP BY md_12
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS "column", avg(coalesce(CAST(FLAG_WORK_PHONE AS DOUBLE), md_13)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_WORK_PHONE AS DOUBLE), md_13)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_WORK_PHONE AS DOUBLE), md_13)) END AS scale FROM fit, med WHERE md_13 IS NOT NULL GROUP BY md_13
UNION ALL
SELECT 'FLAG_PHONE' AS "column", avg(coalesce(CAST(FLAG_PHONE AS DOUBLE), md_14)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_PHONE AS DOUBLE), md_14)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_PHONE AS DOUBLE), md_14)) END AS scale FROM fit, med WHERE md_14 IS NOT NULL GROUP BY md_14
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", avg(coalesce(CAST(FLAG_EMAIL AS DOUBLE), md_15)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_EMAIL AS DOUBLE), md_15)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_EMAIL AS DOUBLE), md_15)) END AS scale FROM fit, med WHERE md_15 IS NOT NULL GROUP BY md_15
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", avg(coalesce(CASE WHEN isnan(CNT_FAM_MEMBERS) OR isinf(CNT_FAM_MEMBERS) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END, md_16)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(CNT_FAM_MEMBERS) OR isinf(CNT_FAM_MEMBERS) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END, md_16)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(CNT_FAM_MEMBERS) OR isinf(CNT_FAM_MEMBERS) THEN NULL ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END, md_16)) END AS scale FROM fit, med WHERE md_16 IS NOT NULL GROUP BY md_16
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", avg(coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), md_17)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), md_17)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), md_17)) END AS scale FROM fit, med WHERE md_17 IS NOT NULL GROUP BY md_17
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", avg(coalesce(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), md_18)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), md_18)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), md_18)) END AS scale FROM fit, med WHERE md_18 IS NOT NULL GROUP BY md_18
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS "column", avg(coalesce(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE), md_19)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE), md_19)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE), md_19)) END AS scale FROM fit, med WHERE md_19 IS NOT NULL GROUP BY md_19
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", avg(coalesce(CASE WHEN isnan(EXT_SOURCE_1) OR isinf(EXT_SOURCE_1) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END, md_20)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(EXT_SOURCE_1) OR isinf(EXT_SOURCE_1) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END, md_20)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(EXT_SOURCE_1) OR isinf(EXT_SOURCE_1) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END, md_20)) END AS scale FROM fit, med WHERE md_20 IS NOT NULL GROUP BY md_20
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", avg(coalesce(CASE WHEN isnan(EXT_SOURCE_2) OR isinf(EXT_SOURCE_2) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END, md_21)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(EXT_SOURCE_2) OR isinf(EXT_SOURCE_2) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END, md_21)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(EXT_SOURCE_2) OR isinf(EXT_SOURCE_2) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END, md_21)) END AS scale FROM fit, med WHERE md_21 IS NOT NULL GROUP BY md_21
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", avg(coalesce(CASE WHEN isnan(EXT_SOURCE_3) OR isinf(EXT_SOURCE_3) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END, md_22)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(EXT_SOURCE_3) OR isinf(EXT_SOURCE_3) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END, md_22)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(EXT_SOURCE_3) OR isinf(EXT_SOURCE_3) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END, md_22)) END AS scale FROM fit, med WHERE md_22 IS NOT NULL GROUP BY md_22
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", avg(coalesce(CASE WHEN isnan(APARTMENTS_AVG) OR isinf(APARTMENTS_AVG) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END, md_23)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(APARTMENTS_AVG) OR isinf(APARTMENTS_AVG) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END, md_23)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(APARTMENTS_AVG) OR isinf(APARTMENTS_AVG) THEN NULL ELSE CAST(APARTMENTS_AVG AS DOUBLE) END, md_23)) END AS scale FROM fit, med WHERE md_23 IS NOT NULL GROUP BY md_23
UNION ALL
SELECT 'APARTMENTS_MODE' AS "column", avg(coalesce(CASE WHEN isnan(APARTMENTS_MODE) OR isinf(APARTMENTS_MODE) THEN NULL ELSE CAST(APARTMENTS_MODE AS DOUBLE) END, md_24)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(APARTMENTS_MODE) OR isinf(APARTMENTS_MODE) THEN NULL ELSE CAST(APARTMENTS_MODE AS DOUBLE) END, md_24)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(APARTMENTS_MODE) OR isinf(APARTMENTS_MODE) THEN NULL ELSE CAST(APARTMENTS_MODE AS DOUBLE) END, md_24)) END AS scale FROM fit, med WHERE md_24 IS NOT NULL GROUP BY md_24
UNION ALL
SELECT 'APARTMENTS_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(APARTMENTS_MEDI) OR isinf(APARTMENTS_MEDI) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END, md_25)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(APARTMENTS_MEDI) OR isinf(APARTMENTS_MEDI) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END, md_25)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(APARTMENTS_MEDI) OR isinf(APARTMENTS_MEDI) THEN NULL ELSE CAST(APARTMENTS_MEDI AS DOUBLE) END, md_25)) END AS scale FROM fit, med WHERE md_25 IS NOT NULL GROUP BY md_25
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS "column", avg(coalesce(CASE WHEN isnan(BASEMENTAREA_AVG) OR isinf(BASEMENTAREA_AVG) THEN NULL ELSE CAST(BASEMENTAREA_AVG AS DOUBLE) END, md_26)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(BASEMENTAREA_AVG) OR isinf(BASEMENTAREA_AVG) THEN NULL ELSE CAST(BASEMENTAREA_AVG AS DOUBLE) END, md_26)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(BASEMENTAREA_AVG) OR isinf(BASEMENTAREA_AVG) THEN NULL ELSE CAST(BASEMENTAREA_AVG AS DOUBLE) END, md_26)) END AS scale FROM fit, med WHERE md_26 IS NOT NULL GROUP BY md_26
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS "column", avg(coalesce(CASE WHEN isnan(BASEMENTAREA_MODE) OR isinf(BASEMENTAREA_MODE) THEN NULL ELSE CAST(BASEMENTAREA_MODE AS DOUBLE) END, md_27)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(BASEMENTAREA_MODE) OR isinf(BASEMENTAREA_MODE) THEN NULL ELSE CAST(BASEMENTAREA_MODE AS DOUBLE) END, md_27)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(BASEMENTAREA_MODE) OR isinf(BASEMENTAREA_MODE) THEN NULL ELSE CAST(BASEMENTAREA_MODE AS DOUBLE) END, md_27)) END AS scale FROM fit, med WHERE md_27 IS NOT NULL GROUP BY md_27
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(BASEMENTAREA_MEDI) OR isinf(BASEMENTAREA_MEDI) THEN NULL ELSE CAST(BASEMENTAREA_MEDI AS DOUBLE) END, md_28)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(BASEMENTAREA_MEDI) OR isinf(BASEMENTAREA_MEDI) THEN NULL ELSE CAST(BASEMENTAREA_MEDI AS DOUBLE) END, md_28)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(BASEMENTAREA_MEDI) OR isinf(BASEMENTAREA_MEDI) THEN NULL ELSE CAST(BASEMENTAREA_MEDI AS DOUBLE) END, md_28)) END AS scale FROM fit, med WHERE md_28 IS NOT NULL GROUP BY md_28
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS "column", avg(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) OR isinf(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE) END, md_29)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) OR isinf(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE) END, md_29)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) OR isinf(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE) END, md_29)) END AS scale FROM fit, med WHERE md_29 IS NOT NULL GROUP BY md_29
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MODE' AS "column", avg(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) OR isinf(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) END, md_30)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) OR isinf(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) END, md_30)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) OR isinf(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) END, md_30)) END AS scale FROM fit, med WHERE md_30 IS NOT NULL GROUP BY md_30
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) OR isinf(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END, md_31)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) OR isinf(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END, md_31)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) OR isinf(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE CAST(YEARS_BEGINEXPLUATATION_MEDI AS DOUBLE) END, md_31)) END AS scale FROM fit, med WHERE md_31 IS NOT NULL GROUP BY md_31
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS "column", avg(coalesce(CASE WHEN isnan(YEARS_BUILD_AVG) OR isinf(YEARS_BUILD_AVG) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END, md_32)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(YEARS_BUILD_AVG) OR isinf(YEARS_BUILD_AVG) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END, md_32)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(YEARS_BUILD_AVG) OR isinf(YEARS_BUILD_AVG) THEN NULL ELSE CAST(YEARS_BUILD_AVG AS DOUBLE) END, md_32)) END AS scale FROM fit, med WHERE md_32 IS NOT NULL GROUP BY md_32
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS "column", avg(coalesce(CASE WHEN isnan(YEARS_BUILD_MODE) OR isinf(YEARS_BUILD_MODE) THEN NULL ELSE CAST(YEARS_BUILD_MODE AS DOUBLE) END, md_33)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(YEARS_BUILD_MODE) OR isinf(YEARS_BUILD_MODE) THEN NULL ELSE CAST(YEARS_BUILD_MODE AS DOUBLE) END, md_33)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(YEARS_BUILD_MODE) OR isinf(YEARS_BUILD_MODE) THEN NULL ELSE CAST(YEARS_BUILD_MODE AS DOUBLE) END, md_33)) END AS scale FROM fit, med WHERE md_33 IS NOT NULL GROUP BY md_33
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(YEARS_BUILD_MEDI) OR isinf(YEARS_BUILD_MEDI) THEN NULL ELSE CAST(YEARS_BUILD_MEDI AS DOUBLE) END, md_34)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(YEARS_BUILD_MEDI) OR isinf(YEARS_BUILD_MEDI) THEN NULL ELSE CAST(YEARS_BUILD_MEDI AS DOUBLE) END, md_34)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(YEARS_BUILD_MEDI) OR isinf(YEARS_BUILD_MEDI) THEN NULL ELSE CAST(YEARS_BUILD_MEDI AS DOUBLE) END, md_34)) END AS scale FROM fit, med WHERE md_34 IS NOT NULL GROUP BY md_34
UNION ALL
SELECT 'COMMONAREA_AVG' AS "column", avg(coalesce(CASE WHEN isnan(COMMONAREA_AVG) OR isinf(COMMONAREA_AVG) THEN NULL ELSE CAST(COMMONAREA_AVG AS DOUBLE) END, md_35)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(COMMONAREA_AVG) OR isinf(COMMONAREA_AVG) THEN NULL ELSE CAST(COMMONAREA_AVG AS DOUBLE) END, md_35)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(COMMONAREA_AVG) OR isinf(COMMONAREA_AVG) THEN NULL ELSE CAST(COMMONAREA_AVG AS DOUBLE) END, md_35)) END AS scale FROM fit, med WHERE md_35 IS NOT NULL GROUP BY md_35
UNION ALL
SELECT 'COMMONAREA_MODE' AS "column", avg(coalesce(CASE WHEN isnan(COMMONAREA_MODE) OR isinf(COMMONAREA_MODE) THEN NULL ELSE CAST(COMMONAREA_MODE AS DOUBLE) END, md_36)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(COMMONAREA_MODE) OR isinf(COMMONAREA_MODE) THEN NULL ELSE CAST(COMMONAREA_MODE AS DOUBLE) END, md_36)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(COMMONAREA_MODE) OR isinf(COMMONAREA_MODE) THEN NULL ELSE CAST(COMMONAREA_MODE AS DOUBLE) END, md_36)) END AS scale FROM fit, med WHERE md_36 IS NOT NULL GROUP BY md_36
UNION ALL
SELECT 'COMMONAREA_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(COMMONAREA_MEDI) OR isinf(COMMONAREA_MEDI) THEN NULL ELSE CAST(COMMONAREA_MEDI AS DOUBLE) END, md_37)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(COMMONAREA_MEDI) OR isinf(COMMONAREA_MEDI) THEN NULL ELSE CAST(COMMONAREA_MEDI AS DOUBLE) END, md_37)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(COMMONAREA_MEDI) OR isinf(COMMONAREA_MEDI) THEN NULL ELSE CAST(COMMONAREA_MEDI AS DOUBLE) END, md_37)) END AS scale FROM fit, med WHERE md_37 IS NOT NULL GROUP BY md_37
UNION ALL
SELECT 'ELEVATORS_AVG' AS "column", avg(coalesce(CASE WHEN isnan(ELEVATORS_AVG) OR isinf(ELEVATORS_AVG) THEN NULL ELSE CAST(ELEVATORS_AVG AS DOUBLE) END, md_38)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(ELEVATORS_AVG) OR isinf(ELEVATORS_AVG) THEN NULL ELSE CAST(ELEVATORS_AVG AS DOUBLE) END, md_38)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(ELEVATORS_AVG) OR isinf(ELEVATORS_AVG) THEN NULL ELSE CAST(ELEVATORS_AVG AS DOUBLE) END, md_38)) END AS scale FROM fit, med WHERE md_38 IS NOT NULL GROUP BY md_38
UNION ALL
SELECT 'ELEVATORS_MODE' AS "column", avg(coalesce(CASE WHEN isnan(ELEVATORS_MODE) OR isinf(ELEVATORS_MODE) THEN NULL ELSE CAST(ELEVATORS_MODE AS DOUBLE) END, md_39)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(ELEVATORS_MODE) OR isinf(ELEVATORS_MODE) THEN NULL ELSE CAST(ELEVATORS_MODE AS DOUBLE) END, md_39)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(ELEVATORS_MODE) OR isinf(ELEVATORS_MODE) THEN NULL ELSE CAST(ELEVATORS_MODE AS DOUBLE) END, md_39)) END AS scale FROM fit, med WHERE md_39 IS NOT NULL GROUP BY md_39
UNION ALL
SELECT 'ELEVATORS_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(ELEVATORS_MEDI) OR isinf(ELEVATORS_MEDI) THEN NULL ELSE CAST(ELEVATORS_MEDI AS DOUBLE) END, md_40)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(ELEVATORS_MEDI) OR isinf(ELEVATORS_MEDI) THEN NULL ELSE CAST(ELEVATORS_MEDI AS DOUBLE) END, md_40)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(ELEVATORS_MEDI) OR isinf(ELEVATORS_MEDI) THEN NULL ELSE CAST(ELEVATORS_MEDI AS DOUBLE) END, md_40)) END AS scale FROM fit, med WHERE md_40 IS NOT NULL GROUP BY md_40
UNION ALL
SELECT 'ENTRANCES_AVG' AS "column", avg(coalesce(CASE WHEN isnan(ENTRANCES_AVG) OR isinf(ENTRANCES_AVG) THEN NULL ELSE CAST(ENTRANCES_AVG AS DOUBLE) END, md_41)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(ENTRANCES_AVG) OR isinf(ENTRANCES_AVG) THEN NULL ELSE CAST(ENTRANCES_AVG AS DOUBLE) END, md_41)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(ENTRANCES_AVG) OR isinf(ENTRANCES_AVG) THEN NULL ELSE CAST(ENTRANCES_AVG AS DOUBLE) END, md_41)) END AS scale FROM fit, med WHERE md_41 IS NOT NULL GROUP BY md_41
UNION ALL
SELECT 'ENTRANCES_MODE' AS "column", avg(coalesce(CASE WHEN isnan(ENTRANCES_MODE) OR isinf(ENTRANCES_MODE) THEN NULL ELSE CAST(ENTRANCES_MODE AS DOUBLE) END, md_42)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(ENTRANCES_MODE) OR isinf(ENTRANCES_MODE) THEN NULL ELSE CAST(ENTRANCES_MODE AS DOUBLE) END, md_42)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(ENTRANCES_MODE) OR isinf(ENTRANCES_MODE) THEN NULL ELSE CAST(ENTRANCES_MODE AS DOUBLE) END, md_42)) END AS scale FROM fit, med WHERE md_42 IS NOT NULL GROUP BY md_42
UNION ALL
SELECT 'ENTRANCES_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(ENTRANCES_MEDI) OR isinf(ENTRANCES_MEDI) THEN NULL ELSE CAST(ENTRANCES_MEDI AS DOUBLE) END, md_43)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(ENTRANCES_MEDI) OR isinf(ENTRANCES_MEDI) THEN NULL ELSE CAST(ENTRANCES_MEDI AS DOUBLE) END, md_43)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(ENTRANCES_MEDI) OR isinf(ENTRANCES_MEDI) THEN NULL ELSE CAST(ENTRANCES_MEDI AS DOUBLE) END, md_43)) END AS scale FROM fit, med WHERE md_43 IS NOT NULL GROUP BY md_43
UNION ALL
SELECT 'FLOORSMAX_AVG' AS "column", avg(coalesce(CASE WHEN isnan(FLOORSMAX_AVG) OR isinf(FLOORSMAX_AVG) THEN NULL ELSE CAST(FLOORSMAX_AVG AS DOUBLE) END, md_44)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(FLOORSMAX_AVG) OR isinf(FLOORSMAX_AVG) THEN NULL ELSE CAST(FLOORSMAX_AVG AS DOUBLE) END, md_44)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(FLOORSMAX_AVG) OR isinf(FLOORSMAX_AVG) THEN NULL ELSE CAST(FLOORSMAX_AVG AS DOUBLE) END, md_44)) END AS scale FROM fit, med WHERE md_44 IS NOT NULL GROUP BY md_44
UNION ALL
SELECT 'FLOORSMAX_MODE' AS "column", avg(coalesce(CASE WHEN isnan(FLOORSMAX_MODE) OR isinf(FLOORSMAX_MODE) THEN NULL ELSE CAST(FLOORSMAX_MODE AS DOUBLE) END, md_45)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(FLOORSMAX_MODE) OR isinf(FLOORSMAX_MODE) THEN NULL ELSE CAST(FLOORSMAX_MODE AS DOUBLE) END, md_45)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(FLOORSMAX_MODE) OR isinf(FLOORSMAX_MODE) THEN NULL ELSE CAST(FLOORSMAX_MODE AS DOUBLE) END, md_45)) END AS scale FROM fit, med WHERE md_45 IS NOT NULL GROUP BY md_45
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(FLOORSMAX_MEDI) OR isinf(FLOORSMAX_MEDI) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END, md_46)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(FLOORSMAX_MEDI) OR isinf(FLOORSMAX_MEDI) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END, md_46)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(FLOORSMAX_MEDI) OR isinf(FLOORSMAX_MEDI) THEN NULL ELSE CAST(FLOORSMAX_MEDI AS DOUBLE) END, md_46)) END AS scale FROM fit, med WHERE md_46 IS NOT NULL GROUP BY md_46
UNION ALL
SELECT 'LIVINGAREA_AVG' AS "column", avg(coalesce(CASE WHEN isnan(LIVINGAREA_AVG) OR isinf(LIVINGAREA_AVG) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END, md_47)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(LIVINGAREA_AVG) OR isinf(LIVINGAREA_AVG) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END, md_47)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(LIVINGAREA_AVG) OR isinf(LIVINGAREA_AVG) THEN NULL ELSE CAST(LIVINGAREA_AVG AS DOUBLE) END, md_47)) END AS scale FROM fit, med WHERE md_47 IS NOT NULL GROUP BY md_47
UNION ALL
SELECT 'LIVINGAREA_MODE' AS "column", avg(coalesce(CASE WHEN isnan(LIVINGAREA_MODE) OR isinf(LIVINGAREA_MODE) THEN NULL ELSE CAST(LIVINGAREA_MODE AS DOUBLE) END, md_48)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(LIVINGAREA_MODE) OR isinf(LIVINGAREA_MODE) THEN NULL ELSE CAST(LIVINGAREA_MODE AS DOUBLE) END, md_48)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(LIVINGAREA_MODE) OR isinf(LIVINGAREA_MODE) THEN NULL ELSE CAST(LIVINGAREA_MODE AS DOUBLE) END, md_48)) END AS scale FROM fit, med WHERE md_48 IS NOT NULL GROUP BY md_48
UNION ALL
SELECT 'LIVINGAREA_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(LIVINGAREA_MEDI) OR isinf(LIVINGAREA_MEDI) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END, md_49)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(LIVINGAREA_MEDI) OR isinf(LIVINGAREA_MEDI) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END, md_49)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(LIVINGAREA_MEDI) OR isinf(LIVINGAREA_MEDI) THEN NULL ELSE CAST(LIVINGAREA_MEDI AS DOUBLE) END, md_49)) END AS scale FROM fit, med WHERE md_49 IS NOT NULL GROUP BY md_49
UNION ALL
SELECT 'NONLIVINGAREA_AVG' AS "column", avg(coalesce(CASE WHEN isnan(NONLIVINGAREA_AVG) OR isinf(NONLIVINGAREA_AVG) THEN NULL ELSE CAST(NONLIVINGAREA_AVG AS DOUBLE) END, md_50)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(NONLIVINGAREA_AVG) OR isinf(NONLIVINGAREA_AVG) THEN NULL ELSE CAST(NONLIVINGAREA_AVG AS DOUBLE) END, md_50)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(NONLIVINGAREA_AVG) OR isinf(NONLIVINGAREA_AVG) THEN NULL ELSE CAST(NONLIVINGAREA_AVG AS DOUBLE) END, md_50)) END AS scale FROM fit, med WHERE md_50 IS NOT NULL GROUP BY md_50
UNION ALL
SELECT 'NONLIVINGAREA_MODE' AS "column", avg(coalesce(CASE WHEN isnan(NONLIVINGAREA_MODE) OR isinf(NONLIVINGAREA_MODE) THEN NULL ELSE CAST(NONLIVINGAREA_MODE AS DOUBLE) END, md_51)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(NONLIVINGAREA_MODE) OR isinf(NONLIVINGAREA_MODE) THEN NULL ELSE CAST(NONLIVINGAREA_MODE AS DOUBLE) END, md_51)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(NONLIVINGAREA_MODE) OR isinf(NONLIVINGAREA_MODE) THEN NULL ELSE CAST(NONLIVINGAREA_MODE AS DOUBLE) END, md_51)) END AS scale FROM fit, med WHERE md_51 IS NOT NULL GROUP BY md_51
UNION ALL
SELECT 'NONLIVINGAREA_MEDI' AS "column", avg(coalesce(CASE WHEN isnan(NONLIVINGAREA_MEDI) OR isinf(NONLIVINGAREA_MEDI) THEN NULL ELSE CAST(NONLIVINGAREA_MEDI AS DOUBLE) END, md_52)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(NONLIVINGAREA_MEDI) OR isinf(NONLIVINGAREA_MEDI) THEN NULL ELSE CAST(NONLIVINGAREA_MEDI AS DOUBLE) END, md_52)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(NONLIVINGAREA_MEDI) OR isinf(NONLIVINGAREA_MEDI) THEN NULL ELSE CAST(NONLIVINGAREA_MEDI AS DOUBLE) END, md_52)) END AS scale FROM fit, med WHERE md_52 IS NOT NULL GROUP BY md_52
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", avg(coalesce(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isinf(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END, md_53)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isinf(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END, md_53)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) OR isinf(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END, md_53)) END AS scale FROM fit, med WHERE md_53 IS NOT NULL GROUP BY md_53
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", avg(coalesce(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) OR isinf(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END, md_54)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) OR isinf(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END, md_54)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) OR isinf(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) END, md_54)) END AS scale FROM fit, med WHERE md_54 IS NOT NULL GROUP BY md_54
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", avg(coalesce(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) OR isinf(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END, md_55)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) OR isinf(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END, md_55)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) OR isinf(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) END, md_55)) END AS scale FROM fit, med WHERE md_55 IS NOT NULL GROUP BY md_55
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS "column", avg(coalesce(CAST(FLAG_DOCUMENT_2 AS DOUBLE), md_56)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_DOCUMENT_2 AS DOUBLE), md_56)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_DOCUMENT_2 AS DOUBLE), md_56)) END AS scale FROM fit, med WHERE md_56 IS NOT NULL GROUP BY md_56
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", avg(coalesce(CAST(FLAG_DOCUMENT_3 AS DOUBLE), md_57)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_DOCUMENT_3 AS DOUBLE), md_57)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_DOCUMENT_3 AS DOUBLE), md_57)) END AS scale FROM fit, med WHERE md_57 IS NOT NULL GROUP BY md_57
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS "column", avg(coalesce(CAST(FLAG_DOCUMENT_12 AS DOUBLE), md_58)) AS mean, CASE WHEN stddev_pop(coalesce(CAST(FLAG_DOCUMENT_12 AS DOUBLE), md_58)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CAST(FLAG_DOCUMENT_12 AS DOUBLE), md_58)) END AS scale FROM fit, med WHERE md_58 IS NOT NULL GROUP BY md_58
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", avg(coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) OR isinf(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END, md_59)) AS mean, CASE WHEN stddev_pop(coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) OR isinf(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END, md_59)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) OR isinf(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) END, md_59)) END AS scale FROM fit, med WHERE md_59 IS NOT NULL GROUP BY md_59
