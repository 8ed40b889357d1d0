-- Rows, width, first ten column names and missing cells of the eight catalog tables.
SELECT 'application' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(78 AS BIGINT) AS n_columns, ['SK_ID_CURR', 'TARGET', 'NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) + count(*) FILTER (WHERE TARGET IS NULL) + count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) + count(*) FILTER (WHERE CODE_GENDER IS NULL) + count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) + count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) + count(*) FILTER (WHERE CNT_CHILDREN IS NULL) + count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) + count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) + count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) + count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) + count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) + count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) + count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) + count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) + count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) + count(*) FILTER (WHERE (REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) + count(*) FILTER (WHERE DAYS_BIRTH IS NULL) + count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) + count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) + count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) + count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) + count(*) FILTER (WHERE FLAG_MOBIL IS NULL) + count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) + count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) + count(*) FILTER (WHERE FLAG_PHONE IS NULL) + count(*) FILTER (WHERE FLAG_EMAIL IS NULL) + count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) + count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) + count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) + count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) + count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) + count(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) + count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) + count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) + count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) + count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) + count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) + count(*) FILTER (WHERE (APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE))) + count(*) FILTER (WHERE (APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI))) + count(*) FILTER (WHERE (BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG))) + count(*) FILTER (WHERE (BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE))) + count(*) FILTER (WHERE (BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI))) + count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG))) + count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE))) + count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI))) + count(*) FILTER (WHERE (YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG))) + count(*) FILTER (WHERE (YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE))) + count(*) FILTER (WHERE (YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI))) + count(*) FILTER (WHERE (COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG))) + count(*) FILTER (WHERE (COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE))) + count(*) FILTER (WHERE (COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI))) + count(*) FILTER (WHERE (ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG))) + count(*) FILTER (WHERE (ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE))) + count(*) FILTER (WHERE (ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI))) + count(*) FILTER (WHERE (ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG))) + count(*) FILTER (WHERE (ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE))) + count(*) FILTER (WHERE (ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI))) + count(*) FILTER (WHERE (FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) + count(*) FILTER (WHERE (FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE))) + count(*) FILTER (WHERE (FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI))) + count(*) FILTER (WHERE (LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG))) + count(*) FILTER (WHERE (LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE))) + count(*) FILTER (WHERE (LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI))) + count(*) FILTER (WHERE (NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG))) + count(*) FILTER (WHERE (NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE))) + count(*) FILTER (WHERE (NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI))) + count(*) FILTER (WHERE FONDKAPREMONT_MODE IS NULL) + count(*) FILTER (WHERE HOUSETYPE_MODE IS NULL) + count(*) FILTER (WHERE WALLSMATERIAL_MODE IS NULL) + count(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) + count(*) FILTER (WHERE (OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE))) + count(*) FILTER (WHERE (DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE))) + count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) + count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) + count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) + count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) + count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) AS BIGINT) AS missing_cells FROM application
UNION ALL
SELECT 'bureau' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(17 AS BIGINT) AS n_columns, ['SK_ID_CURR', 'SK_ID_BUREAU', 'CREDIT_ACTIVE', 'CREDIT_CURRENCY', 'DAYS_CREDIT', 'CREDIT_DAY_OVERDUE', 'DAYS_CREDIT_ENDDATE', 'DAYS_ENDDATE_FACT', 'AMT_CREDIT_MAX_OVERDUE', 'CNT_CREDIT_PROLONG'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) + count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) + count(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) + count(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) + count(*) FILTER (WHERE DAYS_CREDIT IS NULL) + count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL) + count(*) FILTER (WHERE (DAYS_CREDIT_ENDDATE IS NULL OR isnan(DAYS_CREDIT_ENDDATE))) + count(*) FILTER (WHERE (DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT))) + count(*) FILTER (WHERE (AMT_CREDIT_MAX_OVERDUE IS NULL OR isnan(AMT_CREDIT_MAX_OVERDUE))) + count(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL) + count(*) FILTER (WHERE (AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM))) + count(*) FILTER (WHERE (AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT))) + count(*) FILTER (WHERE (AMT_CREDIT_SUM_LIMIT IS NULL OR isnan(AMT_CREDIT_SUM_LIMIT))) + count(*) FILTER (WHERE (AMT_CREDIT_SUM_OVERDUE IS NULL OR isnan(AMT_CREDIT_SUM_OVERDUE))) + count(*) FILTER (WHERE CREDIT_TYPE IS NULL) + count(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL) + count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS BIGINT) AS missing_cells FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(3 AS BIGINT) AS n_columns, ['SK_ID_BUREAU', 'MONTHS_BALANCE', 'STATUS'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) + count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) + count(*) FILTER (WHERE STATUS IS NULL) AS BIGINT) AS missing_cells FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(23 AS BIGINT) AS n_columns, ['SK_ID_PREV', 'SK_ID_CURR', 'NAME_CONTRACT_TYPE', 'AMT_ANNUITY', 'AMT_APPLICATION', 'AMT_CREDIT', 'AMT_DOWN_PAYMENT', 'AMT_GOODS_PRICE', 'WEEKDAY_APPR_PROCESS_START', 'HOUR_APPR_PROCESS_START'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) + count(*) FILTER (WHERE SK_ID_CURR IS NULL) + count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) + count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) + count(*) FILTER (WHERE (AMT_APPLICATION IS NULL OR isnan(AMT_APPLICATION))) + count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) + count(*) FILTER (WHERE (AMT_DOWN_PAYMENT IS NULL OR isnan(AMT_DOWN_PAYMENT))) + count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) + count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) + count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) + count(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) + count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) + count(*) FILTER (WHERE DAYS_DECISION IS NULL) + count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) + count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) + count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) + count(*) FILTER (WHERE NAME_PRODUCT_TYPE IS NULL) + count(*) FILTER (WHERE CHANNEL_TYPE IS NULL) + count(*) FILTER (WHERE (CNT_PAYMENT IS NULL OR isnan(CNT_PAYMENT))) + count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) + count(*) FILTER (WHERE (DAYS_FIRST_DUE IS NULL OR isnan(DAYS_FIRST_DUE))) + count(*) FILTER (WHERE (DAYS_TERMINATION IS NULL OR isnan(DAYS_TERMINATION))) + count(*) FILTER (WHERE (NFLAG_INSURED_ON_APPROVAL IS NULL OR isnan(NFLAG_INSURED_ON_APPROVAL))) AS BIGINT) AS missing_cells FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS BIGINT) AS n_columns, ['SK_ID_PREV', 'SK_ID_CURR', 'MONTHS_BALANCE', 'CNT_INSTALMENT', 'CNT_INSTALMENT_FUTURE', 'NAME_CONTRACT_STATUS', 'SK_DPD', 'SK_DPD_DEF'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) + count(*) FILTER (WHERE SK_ID_CURR IS NULL) + count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) + count(*) FILTER (WHERE (CNT_INSTALMENT IS NULL OR isnan(CNT_INSTALMENT))) + count(*) FILTER (WHERE (CNT_INSTALMENT_FUTURE IS NULL OR isnan(CNT_INSTALMENT_FUTURE))) + count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) + count(*) FILTER (WHERE SK_DPD IS NULL) + count(*) FILTER (WHERE SK_DPD_DEF IS NULL) AS BIGINT) AS missing_cells FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS BIGINT) AS n_columns, ['SK_ID_PREV', 'SK_ID_CURR', 'NUM_INSTALMENT_VERSION', 'NUM_INSTALMENT_NUMBER', 'DAYS_INSTALMENT', 'DAYS_ENTRY_PAYMENT', 'AMT_INSTALMENT', 'AMT_PAYMENT'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) + count(*) FILTER (WHERE SK_ID_CURR IS NULL) + count(*) FILTER (WHERE (NUM_INSTALMENT_VERSION IS NULL OR isnan(NUM_INSTALMENT_VERSION))) + count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) + count(*) FILTER (WHERE (DAYS_INSTALMENT IS NULL OR isnan(DAYS_INSTALMENT))) + count(*) FILTER (WHERE (DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT))) + count(*) FILTER (WHERE (AMT_INSTALMENT IS NULL OR isnan(AMT_INSTALMENT))) + count(*) FILTER (WHERE (AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT))) AS BIGINT) AS missing_cells FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(17 AS BIGINT) AS n_columns, ['SK_ID_PREV', 'SK_ID_CURR', 'MONTHS_BALANCE', 'AMT_BALANCE', 'AMT_CREDIT_LIMIT_ACTUAL', 'AMT_DRAWINGS_ATM_CURRENT', 'AMT_DRAWINGS_CURRENT', 'AMT_INST_MIN_REGULARITY', 'AMT_PAYMENT_CURRENT', 'AMT_PAYMENT_TOTAL_CURRENT'] AS first_columns, CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) + count(*) FILTER (WHERE SK_ID_CURR IS NULL) + count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) + count(*) FILTER (WHERE (AMT_BALANCE IS NULL OR isnan(AMT_BALANCE))) + count(*) FILTER (WHERE (AMT_CREDIT_LIMIT_ACTUAL IS NULL OR isnan(AMT_CREDIT_LIMIT_ACTUAL))) + count(*) FILTER (WHERE (AMT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(AMT_DRAWINGS_ATM_CURRENT))) + count(*) FILTER (WHERE (AMT_DRAWINGS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_CURRENT))) + count(*) FILTER (WHERE (AMT_INST_MIN_REGULARITY IS NULL OR isnan(AMT_INST_MIN_REGULARITY))) + count(*) FILTER (WHERE (AMT_PAYMENT_CURRENT IS NULL OR isnan(AMT_PAYMENT_CURRENT))) + count(*) FILTER (WHERE (AMT_PAYMENT_TOTAL_CURRENT IS NULL OR isnan(AMT_PAYMENT_TOTAL_CURRENT))) + count(*) FILTER (WHERE (AMT_RECEIVABLE_PRINCIPAL IS NULL OR isnan(AMT_RECEIVABLE_PRINCIPAL))) + count(*) FILTER (WHERE (AMT_TOTAL_RECEIVABLE IS NULL OR isnan(AMT_TOTAL_RECEIVABLE))) + count(*) FILTER (WHERE (CNT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(CNT_DRAWINGS_ATM_CURRENT))) + count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL) + count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) + count(*) FILTER (WHERE SK_DPD IS NULL) + count(*) FILTER (WHERE SK_DPD_DEF IS NULL) AS BIGINT) AS missing_cells FROM credit_card_balance
UNION ALL
SELECT 'columns_description' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS BIGINT) AS n_columns, ['DESC_ID', 'TABLE_FILE', 'ROW_NAME', 'DESCRIPTION', 'SPECIAL'] AS first_columns, CAST(count(*) FILTER (WHERE DESC_ID IS NULL) + count(*) FILTER (WHERE TABLE_FILE IS NULL) + count(*) FILTER (WHERE ROW_NAME IS NULL) + count(*) FILTER (WHERE DESCRIPTION IS NULL) + count(*) FILTER (WHERE SPECIAL IS NULL) AS BIGINT) AS missing_cells FROM columns_description
