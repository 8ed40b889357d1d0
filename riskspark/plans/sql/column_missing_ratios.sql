-- Missing share (NULL, or NaN in floating columns) of every column of the seven lending tables.
SELECT table_name, "column", rows, missing, missing / rows AS missing_ratio FROM (
SELECT 'application' AS table_name, 'SK_ID_CURR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'TARGET' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TARGET IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NAME_CONTRACT_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'CODE_GENDER' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CODE_GENDER IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_OWN_CAR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_OWN_REALTY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'CNT_CHILDREN' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'AMT_INCOME_TOTAL' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'AMT_CREDIT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'AMT_ANNUITY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'AMT_GOODS_PRICE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NAME_TYPE_SUITE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NAME_INCOME_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NAME_EDUCATION_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NAME_FAMILY_STATUS' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NAME_HOUSING_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'REGION_POPULATION_RELATIVE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'DAYS_BIRTH' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'DAYS_EMPLOYED' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'DAYS_REGISTRATION' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'DAYS_ID_PUBLISH' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'OWN_CAR_AGE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_MOBIL' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_EMP_PHONE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_WORK_PHONE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_PHONE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_PHONE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_EMAIL' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'OCCUPATION_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'CNT_FAM_MEMBERS' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'REGION_RATING_CLIENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'HOUR_APPR_PROCESS_START' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'REG_CITY_NOT_LIVE_CITY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ORGANIZATION_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'EXT_SOURCE_1' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'EXT_SOURCE_2' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'EXT_SOURCE_3' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'APARTMENTS_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'APARTMENTS_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'APARTMENTS_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'BASEMENTAREA_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'BASEMENTAREA_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'BASEMENTAREA_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'YEARS_BEGINEXPLUATATION_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'YEARS_BEGINEXPLUATATION_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'YEARS_BEGINEXPLUATATION_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'YEARS_BUILD_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'YEARS_BUILD_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'YEARS_BUILD_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'COMMONAREA_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'COMMONAREA_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'COMMONAREA_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ELEVATORS_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ELEVATORS_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ELEVATORS_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ENTRANCES_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ENTRANCES_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'ENTRANCES_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLOORSMAX_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLOORSMAX_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLOORSMAX_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'LIVINGAREA_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'LIVINGAREA_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'LIVINGAREA_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NONLIVINGAREA_AVG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NONLIVINGAREA_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'NONLIVINGAREA_MEDI' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FONDKAPREMONT_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FONDKAPREMONT_MODE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'HOUSETYPE_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE HOUSETYPE_MODE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'WALLSMATERIAL_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE WALLSMATERIAL_MODE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'EMERGENCYSTATE_MODE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_DOCUMENT_2' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_DOCUMENT_3' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'FLAG_DOCUMENT_12' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'application' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) AS BIGINT) AS missing FROM application
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAYS_CREDIT IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_CREDIT_ENDDATE IS NULL OR isnan(DAYS_CREDIT_ENDDATE))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT_MAX_OVERDUE IS NULL OR isnan(AMT_CREDIT_MAX_OVERDUE))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT_SUM_LIMIT IS NULL OR isnan(AMT_CREDIT_SUM_LIMIT))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT_SUM_OVERDUE IS NULL OR isnan(AMT_CREDIT_SUM_OVERDUE))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CREDIT_TYPE IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS BIGINT) AS missing FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) AS missing FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS BIGINT) AS missing FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE STATUS IS NULL) AS BIGINT) AS missing FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_APPLICATION IS NULL OR isnan(AMT_APPLICATION))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_DOWN_PAYMENT IS NULL OR isnan(AMT_DOWN_PAYMENT))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAYS_DECISION IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PRODUCT_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_PRODUCT_TYPE IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CHANNEL_TYPE IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (CNT_PAYMENT IS NULL OR isnan(CNT_PAYMENT))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_FIRST_DUE IS NULL OR isnan(DAYS_FIRST_DUE))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_TERMINATION IS NULL OR isnan(DAYS_TERMINATION))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_INSURED_ON_APPROVAL' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (NFLAG_INSURED_ON_APPROVAL IS NULL OR isnan(NFLAG_INSURED_ON_APPROVAL))) AS BIGINT) AS missing FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (CNT_INSTALMENT IS NULL OR isnan(CNT_INSTALMENT))) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (CNT_INSTALMENT_FUTURE IS NULL OR isnan(CNT_INSTALMENT_FUTURE))) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_DPD IS NULL) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_DPD_DEF IS NULL) AS BIGINT) AS missing FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (NUM_INSTALMENT_VERSION IS NULL OR isnan(NUM_INSTALMENT_VERSION))) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_INSTALMENT IS NULL OR isnan(DAYS_INSTALMENT))) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT))) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_INSTALMENT IS NULL OR isnan(AMT_INSTALMENT))) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT))) AS BIGINT) AS missing FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_BALANCE IS NULL OR isnan(AMT_BALANCE))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_CREDIT_LIMIT_ACTUAL IS NULL OR isnan(AMT_CREDIT_LIMIT_ACTUAL))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(AMT_DRAWINGS_ATM_CURRENT))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_DRAWINGS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_CURRENT))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_INST_MIN_REGULARITY IS NULL OR isnan(AMT_INST_MIN_REGULARITY))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_PAYMENT_CURRENT IS NULL OR isnan(AMT_PAYMENT_CURRENT))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_PAYMENT_TOTAL_CURRENT IS NULL OR isnan(AMT_PAYMENT_TOTAL_CURRENT))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECEIVABLE_PRINCIPAL' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_RECEIVABLE_PRINCIPAL IS NULL OR isnan(AMT_RECEIVABLE_PRINCIPAL))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (AMT_TOTAL_RECEIVABLE IS NULL OR isnan(AMT_TOTAL_RECEIVABLE))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_ATM_CURRENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (CNT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(CNT_DRAWINGS_ATM_CURRENT))) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_DPD IS NULL) AS BIGINT) AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SK_DPD_DEF IS NULL) AS BIGINT) AS missing FROM credit_card_balance
) m
