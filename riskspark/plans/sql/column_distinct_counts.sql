-- Exact distinct non-missing values and missing cells per application column.
SELECT 'SK_ID_CURR' AS "column", CAST(count(DISTINCT SK_ID_CURR) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'TARGET' AS "column", CAST(count(DISTINCT TARGET) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE TARGET IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS "column", CAST(count(DISTINCT NAME_CONTRACT_TYPE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'CODE_GENDER' AS "column", CAST(count(DISTINCT CODE_GENDER) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE CODE_GENDER IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_OWN_CAR' AS "column", CAST(count(DISTINCT FLAG_OWN_CAR) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS "column", CAST(count(DISTINCT FLAG_OWN_REALTY) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'CNT_CHILDREN' AS "column", CAST(count(DISTINCT CNT_CHILDREN) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", CAST(count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_CREDIT' AS "column", CAST(count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", CAST(count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS "column", CAST(count(DISTINCT NAME_TYPE_SUITE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS "column", CAST(count(DISTINCT NAME_INCOME_TYPE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS "column", CAST(count(DISTINCT NAME_EDUCATION_TYPE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS "column", CAST(count(DISTINCT NAME_FAMILY_STATUS) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS "column", CAST(count(DISTINCT NAME_HOUSING_TYPE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", CAST(count(DISTINCT DAYS_BIRTH) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", CAST(count(DISTINCT DAYS_EMPLOYED) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", CAST(count(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", CAST(count(DISTINCT DAYS_ID_PUBLISH) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", CAST(count(DISTINCT FLAG_MOBIL) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS "column", CAST(count(DISTINCT FLAG_EMP_PHONE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS "column", CAST(count(DISTINCT FLAG_WORK_PHONE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_PHONE' AS "column", CAST(count(DISTINCT FLAG_PHONE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_PHONE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", CAST(count(DISTINCT FLAG_EMAIL) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'OCCUPATION_TYPE' AS "column", CAST(count(DISTINCT OCCUPATION_TYPE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", CAST(count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", CAST(count(DISTINCT REGION_RATING_CLIENT) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS "column", CAST(count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", CAST(count(DISTINCT HOUR_APPR_PROCESS_START) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS "column", CAST(count(DISTINCT REG_CITY_NOT_LIVE_CITY) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS "column", CAST(count(DISTINCT ORGANIZATION_TYPE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", CAST(count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'APARTMENTS_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(APARTMENTS_MODE) THEN NULL ELSE APARTMENTS_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'APARTMENTS_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(APARTMENTS_MEDI) THEN NULL ELSE APARTMENTS_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(BASEMENTAREA_AVG) THEN NULL ELSE BASEMENTAREA_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(BASEMENTAREA_MODE) THEN NULL ELSE BASEMENTAREA_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(BASEMENTAREA_MEDI) THEN NULL ELSE BASEMENTAREA_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE YEARS_BEGINEXPLUATATION_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(YEARS_BUILD_MODE) THEN NULL ELSE YEARS_BUILD_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(YEARS_BUILD_MEDI) THEN NULL ELSE YEARS_BUILD_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'COMMONAREA_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'COMMONAREA_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(COMMONAREA_MODE) THEN NULL ELSE COMMONAREA_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'COMMONAREA_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(COMMONAREA_MEDI) THEN NULL ELSE COMMONAREA_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ELEVATORS_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(ELEVATORS_AVG) THEN NULL ELSE ELEVATORS_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ELEVATORS_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(ELEVATORS_MODE) THEN NULL ELSE ELEVATORS_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ELEVATORS_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(ELEVATORS_MEDI) THEN NULL ELSE ELEVATORS_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ENTRANCES_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(ENTRANCES_AVG) THEN NULL ELSE ENTRANCES_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ENTRANCES_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(ENTRANCES_MODE) THEN NULL ELSE ENTRANCES_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ENTRANCES_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(ENTRANCES_MEDI) THEN NULL ELSE ENTRANCES_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(FLOORSMAX_MODE) THEN NULL ELSE FLOORSMAX_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'LIVINGAREA_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(LIVINGAREA_AVG) THEN NULL ELSE LIVINGAREA_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'LIVINGAREA_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(LIVINGAREA_MODE) THEN NULL ELSE LIVINGAREA_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'LIVINGAREA_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(LIVINGAREA_MEDI) THEN NULL ELSE LIVINGAREA_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NONLIVINGAREA_AVG' AS "column", CAST(count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_AVG) THEN NULL ELSE NONLIVINGAREA_AVG END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NONLIVINGAREA_MODE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_MODE) THEN NULL ELSE NONLIVINGAREA_MODE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NONLIVINGAREA_MEDI' AS "column", CAST(count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_MEDI) THEN NULL ELSE NONLIVINGAREA_MEDI END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FONDKAPREMONT_MODE' AS "column", CAST(count(DISTINCT FONDKAPREMONT_MODE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FONDKAPREMONT_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'HOUSETYPE_MODE' AS "column", CAST(count(DISTINCT HOUSETYPE_MODE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE HOUSETYPE_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'WALLSMATERIAL_MODE' AS "column", CAST(count(DISTINCT WALLSMATERIAL_MODE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE WALLSMATERIAL_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS "column", CAST(count(DISTINCT EMERGENCYSTATE_MODE) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", CAST(count(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS "column", CAST(count(DISTINCT FLAG_DOCUMENT_2) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", CAST(count(DISTINCT FLAG_DOCUMENT_3) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS "column", CAST(count(DISTINCT FLAG_DOCUMENT_12) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", CAST(count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS BIGINT) AS n_distinct, CAST(count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) AS BIGINT) AS n_missing FROM application
