-- Application columns with at most one distinct non-missing value, with that value as text.
SELECT "column", value, n_missing FROM (
SELECT 'SK_ID_CURR' AS "column", count(DISTINCT SK_ID_CURR) AS d, CAST(min(SK_ID_CURR) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'TARGET' AS "column", count(DISTINCT TARGET) AS d, CAST(min(TARGET) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE TARGET IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS "column", count(DISTINCT NAME_CONTRACT_TYPE) AS d, CAST(min(NAME_CONTRACT_TYPE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'CODE_GENDER' AS "column", count(DISTINCT CODE_GENDER) AS d, CAST(min(CODE_GENDER) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE CODE_GENDER IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_OWN_CAR' AS "column", count(DISTINCT FLAG_OWN_CAR) AS d, CAST(min(FLAG_OWN_CAR) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS "column", count(DISTINCT FLAG_OWN_REALTY) AS d, CAST(min(FLAG_OWN_REALTY) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'CNT_CHILDREN' AS "column", count(DISTINCT CNT_CHILDREN) AS d, CAST(min(CNT_CHILDREN) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS d, CAST(min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_CREDIT' AS "column", count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS d, CAST(min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS d, CAST(min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS d, CAST(min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS "column", count(DISTINCT NAME_TYPE_SUITE) AS d, CAST(min(NAME_TYPE_SUITE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS "column", count(DISTINCT NAME_INCOME_TYPE) AS d, CAST(min(NAME_INCOME_TYPE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS "column", count(DISTINCT NAME_EDUCATION_TYPE) AS d, CAST(min(NAME_EDUCATION_TYPE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS "column", count(DISTINCT NAME_FAMILY_STATUS) AS d, CAST(min(NAME_FAMILY_STATUS) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS "column", count(DISTINCT NAME_HOUSING_TYPE) AS d, CAST(min(NAME_HOUSING_TYPE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS d, CAST(min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", count(DISTINCT DAYS_BIRTH) AS d, CAST(min(DAYS_BIRTH) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", count(DISTINCT DAYS_EMPLOYED) AS d, CAST(min(DAYS_EMPLOYED) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", count(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS d, CAST(min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", count(DISTINCT DAYS_ID_PUBLISH) AS d, CAST(min(DAYS_ID_PUBLISH) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS d, CAST(min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", count(DISTINCT FLAG_MOBIL) AS d, CAST(min(FLAG_MOBIL) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS "column", count(DISTINCT FLAG_EMP_PHONE) AS d, CAST(min(FLAG_EMP_PHONE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS "column", count(DISTINCT FLAG_WORK_PHONE) AS d, CAST(min(FLAG_WORK_PHONE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_PHONE' AS "column", count(DISTINCT FLAG_PHONE) AS d, CAST(min(FLAG_PHONE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_PHONE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", count(DISTINCT FLAG_EMAIL) AS d, CAST(min(FLAG_EMAIL) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'OCCUPATION_TYPE' AS "column", count(DISTINCT OCCUPATION_TYPE) AS d, CAST(min(OCCUPATION_TYPE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS d, CAST(min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", count(DISTINCT REGION_RATING_CLIENT) AS d, CAST(min(REGION_RATING_CLIENT) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS "column", count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS d, CAST(min(WEEKDAY_APPR_PROCESS_START) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", count(DISTINCT HOUR_APPR_PROCESS_START) AS d, CAST(min(HOUR_APPR_PROCESS_START) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS "column", count(DISTINCT REG_CITY_NOT_LIVE_CITY) AS d, CAST(min(REG_CITY_NOT_LIVE_CITY) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS "column", count(DISTINCT ORGANIZATION_TYPE) AS d, CAST(min(ORGANIZATION_TYPE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS d, CAST(min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS d, CAST(min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS d, CAST(min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS d, CAST(min(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'APARTMENTS_MODE' AS "column", count(DISTINCT CASE WHEN isnan(APARTMENTS_MODE) THEN NULL ELSE APARTMENTS_MODE END) AS d, CAST(min(CASE WHEN isnan(APARTMENTS_MODE) THEN NULL ELSE APARTMENTS_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'APARTMENTS_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(APARTMENTS_MEDI) THEN NULL ELSE APARTMENTS_MEDI END) AS d, CAST(min(CASE WHEN isnan(APARTMENTS_MEDI) THEN NULL ELSE APARTMENTS_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS "column", count(DISTINCT CASE WHEN isnan(BASEMENTAREA_AVG) THEN NULL ELSE BASEMENTAREA_AVG END) AS d, CAST(min(CASE WHEN isnan(BASEMENTAREA_AVG) THEN NULL ELSE BASEMENTAREA_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS "column", count(DISTINCT CASE WHEN isnan(BASEMENTAREA_MODE) THEN NULL ELSE BASEMENTAREA_MODE END) AS d, CAST(min(CASE WHEN isnan(BASEMENTAREA_MODE) THEN NULL ELSE BASEMENTAREA_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(BASEMENTAREA_MEDI) THEN NULL ELSE BASEMENTAREA_MEDI END) AS d, CAST(min(CASE WHEN isnan(BASEMENTAREA_MEDI) THEN NULL ELSE BASEMENTAREA_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS "column", count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE YEARS_BEGINEXPLUATATION_AVG END) AS d, CAST(min(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE YEARS_BEGINEXPLUATATION_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MODE' AS "column", count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MODE END) AS d, CAST(min(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END) AS d, CAST(min(CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS "column", count(DISTINCT CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END) AS d, CAST(min(CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS "column", count(DISTINCT CASE WHEN isnan(YEARS_BUILD_MODE) THEN NULL ELSE YEARS_BUILD_MODE END) AS d, CAST(min(CASE WHEN isnan(YEARS_BUILD_MODE) THEN NULL ELSE YEARS_BUILD_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(YEARS_BUILD_MEDI) THEN NULL ELSE YEARS_BUILD_MEDI END) AS d, CAST(min(CASE WHEN isnan(YEARS_BUILD_MEDI) THEN NULL ELSE YEARS_BUILD_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'COMMONAREA_AVG' AS "column", count(DISTINCT CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END) AS d, CAST(min(CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'COMMONAREA_MODE' AS "column", count(DISTINCT CASE WHEN isnan(COMMONAREA_MODE) THEN NULL ELSE COMMONAREA_MODE END) AS d, CAST(min(CASE WHEN isnan(COMMONAREA_MODE) THEN NULL ELSE COMMONAREA_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'COMMONAREA_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(COMMONAREA_MEDI) THEN NULL ELSE COMMONAREA_MEDI END) AS d, CAST(min(CASE WHEN isnan(COMMONAREA_MEDI) THEN NULL ELSE COMMONAREA_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ELEVATORS_AVG' AS "column", count(DISTINCT CASE WHEN isnan(ELEVATORS_AVG) THEN NULL ELSE ELEVATORS_AVG END) AS d, CAST(min(CASE WHEN isnan(ELEVATORS_AVG) THEN NULL ELSE ELEVATORS_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ELEVATORS_MODE' AS "column", count(DISTINCT CASE WHEN isnan(ELEVATORS_MODE) THEN NULL ELSE ELEVATORS_MODE END) AS d, CAST(min(CASE WHEN isnan(ELEVATORS_MODE) THEN NULL ELSE ELEVATORS_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ELEVATORS_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(ELEVATORS_MEDI) THEN NULL ELSE ELEVATORS_MEDI END) AS d, CAST(min(CASE WHEN isnan(ELEVATORS_MEDI) THEN NULL ELSE ELEVATORS_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ENTRANCES_AVG' AS "column", count(DISTINCT CASE WHEN isnan(ENTRANCES_AVG) THEN NULL ELSE ENTRANCES_AVG END) AS d, CAST(min(CASE WHEN isnan(ENTRANCES_AVG) THEN NULL ELSE ENTRANCES_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ENTRANCES_MODE' AS "column", count(DISTINCT CASE WHEN isnan(ENTRANCES_MODE) THEN NULL ELSE ENTRANCES_MODE END) AS d, CAST(min(CASE WHEN isnan(ENTRANCES_MODE) THEN NULL ELSE ENTRANCES_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'ENTRANCES_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(ENTRANCES_MEDI) THEN NULL ELSE ENTRANCES_MEDI END) AS d, CAST(min(CASE WHEN isnan(ENTRANCES_MEDI) THEN NULL ELSE ENTRANCES_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_AVG' AS "column", count(DISTINCT CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END) AS d, CAST(min(CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_MODE' AS "column", count(DISTINCT CASE WHEN isnan(FLOORSMAX_MODE) THEN NULL ELSE FLOORSMAX_MODE END) AS d, CAST(min(CASE WHEN isnan(FLOORSMAX_MODE) THEN NULL ELSE FLOORSMAX_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END) AS d, CAST(min(CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'LIVINGAREA_AVG' AS "column", count(DISTINCT CASE WHEN isnan(LIVINGAREA_AVG) THEN NULL ELSE LIVINGAREA_AVG END) AS d, CAST(min(CASE WHEN isnan(LIVINGAREA_AVG) THEN NULL ELSE LIVINGAREA_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'LIVINGAREA_MODE' AS "column", count(DISTINCT CASE WHEN isnan(LIVINGAREA_MODE) THEN NULL ELSE LIVINGAREA_MODE END) AS d, CAST(min(CASE WHEN isnan(LIVINGAREA_MODE) THEN NULL ELSE LIVINGAREA_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'LIVINGAREA_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(LIVINGAREA_MEDI) THEN NULL ELSE LIVINGAREA_MEDI END) AS d, CAST(min(CASE WHEN isnan(LIVINGAREA_MEDI) THEN NULL ELSE LIVINGAREA_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NONLIVINGAREA_AVG' AS "column", count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_AVG) THEN NULL ELSE NONLIVINGAREA_AVG END) AS d, CAST(min(CASE WHEN isnan(NONLIVINGAREA_AVG) THEN NULL ELSE NONLIVINGAREA_AVG END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NONLIVINGAREA_MODE' AS "column", count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_MODE) THEN NULL ELSE NONLIVINGAREA_MODE END) AS d, CAST(min(CASE WHEN isnan(NONLIVINGAREA_MODE) THEN NULL ELSE NONLIVINGAREA_MODE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'NONLIVINGAREA_MEDI' AS "column", count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_MEDI) THEN NULL ELSE NONLIVINGAREA_MEDI END) AS d, CAST(min(CASE WHEN isnan(NONLIVINGAREA_MEDI) THEN NULL ELSE NONLIVINGAREA_MEDI END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FONDKAPREMONT_MODE' AS "column", count(DISTINCT FONDKAPREMONT_MODE) AS d, CAST(min(FONDKAPREMONT_MODE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FONDKAPREMONT_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'HOUSETYPE_MODE' AS "column", count(DISTINCT HOUSETYPE_MODE) AS d, CAST(min(HOUSETYPE_MODE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE HOUSETYPE_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'WALLSMATERIAL_MODE' AS "column", count(DISTINCT WALLSMATERIAL_MODE) AS d, CAST(min(WALLSMATERIAL_MODE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE WALLSMATERIAL_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS "column", count(DISTINCT EMERGENCYSTATE_MODE) AS d, CAST(min(EMERGENCYSTATE_MODE) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", count(DISTINCT CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) AS d, CAST(min(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", count(DISTINCT CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) AS d, CAST(min(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", count(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS d, CAST(min(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS "column", count(DISTINCT FLAG_DOCUMENT_2) AS d, CAST(min(FLAG_DOCUMENT_2) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", count(DISTINCT FLAG_DOCUMENT_3) AS d, CAST(min(FLAG_DOCUMENT_3) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'FLAG_DOCUMENT_12' AS "column", count(DISTINCT FLAG_DOCUMENT_12) AS d, CAST(min(FLAG_DOCUMENT_12) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) AS BIGINT) AS n_missing FROM application
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS d, CAST(min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) AS BIGINT) AS n_missing FROM application
) d
WHERE d <= 1
