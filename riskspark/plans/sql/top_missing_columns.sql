-- The 20 application columns with the largest missing share, ties by name.
SELECT CAST(row_number() OVER (ORDER BY null_ratio DESC, "column") AS INTEGER) AS rank, "column", null_ratio
FROM (
SELECT 'SK_ID_CURR' AS "column", count(*) FILTER (WHERE SK_ID_CURR IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'TARGET' AS "column", count(*) FILTER (WHERE TARGET IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS "column", count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'CODE_GENDER' AS "column", count(*) FILTER (WHERE CODE_GENDER IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_OWN_CAR' AS "column", count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS "column", count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'CNT_CHILDREN' AS "column", count(*) FILTER (WHERE CNT_CHILDREN IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'AMT_CREDIT' AS "column", count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS "column", count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS "column", count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS "column", count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS "column", count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS "column", count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", count(*) FILTER (WHERE (REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", count(*) FILTER (WHERE DAYS_BIRTH IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", count(*) FILTER (WHERE FLAG_MOBIL IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS "column", count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS "column", count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_PHONE' AS "column", count(*) FILTER (WHERE FLAG_PHONE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", count(*) FILTER (WHERE FLAG_EMAIL IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'OCCUPATION_TYPE' AS "column", count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS "column", count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS "column", count(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS "column", count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'APARTMENTS_MODE' AS "column", count(*) FILTER (WHERE (APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'APARTMENTS_MEDI' AS "column", count(*) FILTER (WHERE (APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS "column", count(*) FILTER (WHERE (BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS "column", count(*) FILTER (WHERE (BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS "column", count(*) FILTER (WHERE (BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS "column", count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MODE' AS "column", count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS "column", count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS "column", count(*) FILTER (WHERE (YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS "column", count(*) FILTER (WHERE (YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS "column", count(*) FILTER (WHERE (YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'COMMONAREA_AVG' AS "column", count(*) FILTER (WHERE (COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'COMMONAREA_MODE' AS "column", count(*) FILTER (WHERE (COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'COMMONAREA_MEDI' AS "column", count(*) FILTER (WHERE (COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ELEVATORS_AVG' AS "column", count(*) FILTER (WHERE (ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ELEVATORS_MODE' AS "column", count(*) FILTER (WHERE (ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ELEVATORS_MEDI' AS "column", count(*) FILTER (WHERE (ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ENTRANCES_AVG' AS "column", count(*) FILTER (WHERE (ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ENTRANCES_MODE' AS "column", count(*) FILTER (WHERE (ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'ENTRANCES_MEDI' AS "column", count(*) FILTER (WHERE (ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLOORSMAX_AVG' AS "column", count(*) FILTER (WHERE (FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLOORSMAX_MODE' AS "column", count(*) FILTER (WHERE (FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS "column", count(*) FILTER (WHERE (FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'LIVINGAREA_AVG' AS "column", count(*) FILTER (WHERE (LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'LIVINGAREA_MODE' AS "column", count(*) FILTER (WHERE (LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'LIVINGAREA_MEDI' AS "column", count(*) FILTER (WHERE (LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NONLIVINGAREA_AVG' AS "column", count(*) FILTER (WHERE (NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NONLIVINGAREA_MODE' AS "column", count(*) FILTER (WHERE (NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'NONLIVINGAREA_MEDI' AS "column", count(*) FILTER (WHERE (NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FONDKAPREMONT_MODE' AS "column", count(*) FILTER (WHERE FONDKAPREMONT_MODE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'HOUSETYPE_MODE' AS "column", count(*) FILTER (WHERE HOUSETYPE_MODE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'WALLSMATERIAL_MODE' AS "column", count(*) FILTER (WHERE WALLSMATERIAL_MODE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS "column", count(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", count(*) FILTER (WHERE (OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", count(*) FILTER (WHERE (DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS "column", count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS "column", count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) / count(*) AS null_ratio FROM application
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) / count(*) AS null_ratio FROM application
) r
ORDER BY null_ratio DESC, "column"
LIMIT 20
