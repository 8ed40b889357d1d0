-- Applicant profile: shape, key columns, constant columns and the ten emptiest columns.
WITH s AS (SELECT count(*) AS n,
  count(DISTINCT SK_ID_CURR) AS d_0, count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS m_0,
  count(DISTINCT TARGET) AS d_1, count(*) FILTER (WHERE TARGET IS NULL) AS m_1,
  count(DISTINCT NAME_CONTRACT_TYPE) AS d_2, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS m_2,
  count(DISTINCT CODE_GENDER) AS d_3, count(*) FILTER (WHERE CODE_GENDER IS NULL) AS m_3,
  count(DISTINCT FLAG_OWN_CAR) AS d_4, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS m_4,
  count(DISTINCT FLAG_OWN_REALTY) AS d_5, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS m_5,
  count(DISTINCT CNT_CHILDREN) AS d_6, count(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS m_6,
  count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS d_7, count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) AS m_7,
  count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS d_8, count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) AS m_8,
  count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS d_9, count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS m_9,
  count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS d_10, count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) AS m_10,
  count(DISTINCT NAME_TYPE_SUITE) AS d_11, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS m_11,
  count(DISTINCT NAME_INCOME_TYPE) AS d_12, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS m_12,
  count(DISTINCT NAME_EDUCATION_TYPE) AS d_13, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS m_13,
  count(DISTINCT NAME_FAMILY_STATUS) AS d_14, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS m_14,
  count(DISTINCT NAME_HOUSING_TYPE) AS d_15, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS m_15,
  count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS d_16, count(*) FILTER (WHERE (REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) AS m_16,
  count(DISTINCT DAYS_BIRTH) AS d_17, count(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS m_17,
  count(DISTINCT DAYS_EMPLOYED) AS d_18, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS m_18,
  count(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS d_19, count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) AS m_19,
  count(DISTINCT DAYS_ID_PUBLISH) AS d_20, count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS m_20,
  count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS d_21, count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) AS m_21,
  count(DISTINCT FLAG_MOBIL) AS d_22, count(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS m_22,
  count(DISTINCT FLAG_EMP_PHONE) AS d_23, count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS m_23,
  count(DISTINCT FLAG_WORK_PHONE) AS d_24, count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS m_24,
  count(DISTINCT FLAG_PHONE) AS d_25, count(*) FILTER (WHERE FLAG_PHONE IS NULL) AS m_25,
  count(DISTINCT FLAG_EMAIL) AS d_26, count(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS m_26,
  count(DISTINCT OCCUPATION_TYPE) AS d_27, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS m_27,
  count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS d_28, count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) AS m_28,
  count(DISTINCT REGION_RATING_CLIENT) AS d_29, count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS m_29,
  count(DISTINCT WEEKDAY_APPR_PROCESS_START) AS d_30, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS m_30,
  count(DISTINCT HOUR_APPR_PROCESS_START) AS d_31, count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS m_31,
  count(DISTINCT REG_CITY_NOT_LIVE_CITY) AS d_32, count(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS m_32,
  count(DISTINCT ORGANIZATION_TYPE) AS d_33, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS m_33,
  count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS d_34, count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) AS m_34,
  count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS d_35, count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) AS m_35,
  count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS d_36, count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) AS m_36,
  count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS d_37, count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) AS m_37,
  count(DISTINCT CASE WHEN isnan(APARTMENTS_MODE) THEN NULL ELSE APARTMENTS_MODE END) AS d_38, count(*) FILTER (WHERE (APARTMENTS_MODE IS NULL OR isnan(APARTMENTS_MODE))) AS m_38,
  count(DISTINCT CASE WHEN isnan(APARTMENTS_MEDI) THEN NULL ELSE APARTMENTS_MEDI END) AS d_39, count(*) FILTER (WHERE (APARTMENTS_MEDI IS NULL OR isnan(APARTMENTS_MEDI))) AS m_39,
  count(DISTINCT CASE WHEN isnan(BASEMENTAREA_AVG) THEN NULL ELSE BASEMENTAREA_AVG END) AS d_40, count(*) FILTER (WHERE (BASEMENTAREA_AVG IS NULL OR isnan(BASEMENTAREA_AVG))) AS m_40,
  count(DISTINCT CASE WHEN isnan(BASEMENTAREA_MODE) THEN NULL ELSE BASEMENTAREA_MODE END) AS d_41, count(*) FILTER (WHERE (BASEMENTAREA_MODE IS NULL OR isnan(BASEMENTAREA_MODE))) AS m_41,
  count(DISTINCT CASE WHEN isnan(BASEMENTAREA_MEDI) THEN NULL ELSE BASEMENTAREA_MEDI END) AS d_42, count(*) FILTER (WHERE (BASEMENTAREA_MEDI IS NULL OR isnan(BASEMENTAREA_MEDI))) AS m_42,
  count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_AVG) THEN NULL ELSE YEARS_BEGINEXPLUATATION_AVG END) AS d_43, count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_AVG IS NULL OR isnan(YEARS_BEGINEXPLUATATION_AVG))) AS m_43,
  count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MODE) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MODE END) AS d_44, count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MODE IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MODE))) AS m_44,
  count(DISTINCT CASE WHEN isnan(YEARS_BEGINEXPLUATATION_MEDI) THEN NULL ELSE YEARS_BEGINEXPLUATATION_MEDI END) AS d_45, count(*) FILTER (WHERE (YEARS_BEGINEXPLUATATION_MEDI IS NULL OR isnan(YEARS_BEGINEXPLUATATION_MEDI))) AS m_45,
  count(DISTINCT CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END) AS d_46, count(*) FILTER (WHERE (YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG))) AS m_46,
  count(DISTINCT CASE WHEN isnan(YEARS_BUILD_MODE) THEN NULL ELSE YEARS_BUILD_MODE END) AS d_47, count(*) FILTER (WHERE (YEARS_BUILD_MODE IS NULL OR isnan(YEARS_BUILD_MODE))) AS m_47,
  count(DISTINCT CASE WHEN isnan(YEARS_BUILD_MEDI) THEN NULL ELSE YEARS_BUILD_MEDI END) AS d_48, count(*) FILTER (WHERE (YEARS_BUILD_MEDI IS NULL OR isnan(YEARS_BUILD_MEDI))) AS m_48,
  count(DISTINCT CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END) AS d_49, count(*) FILTER (WHERE (COMMONAREA_AVG IS NULL OR isnan(COMMONAREA_AVG))) AS m_49,
  count(DISTINCT CASE WHEN isnan(COMMONAREA_MODE) THEN NULL ELSE COMMONAREA_MODE END) AS d_50, count(*) FILTER (WHERE (COMMONAREA_MODE IS NULL OR isnan(COMMONAREA_MODE))) AS m_50,
  count(DISTINCT CASE WHEN isnan(COMMONAREA_MEDI) THEN NULL ELSE COMMONAREA_MEDI END) AS d_51, count(*) FILTER (WHERE (COMMONAREA_MEDI IS NULL OR isnan(COMMONAREA_MEDI))) AS m_51,
  count(DISTINCT CASE WHEN isnan(ELEVATORS_AVG) THEN NULL ELSE ELEVATORS_AVG END) AS d_52, count(*) FILTER (WHERE (ELEVATORS_AVG IS NULL OR isnan(ELEVATORS_AVG))) AS m_52,
  count(DISTINCT CASE WHEN isnan(ELEVATORS_MODE) THEN NULL ELSE ELEVATORS_MODE END) AS d_53, count(*) FILTER (WHERE (ELEVATORS_MODE IS NULL OR isnan(ELEVATORS_MODE))) AS m_53,
  count(DISTINCT CASE WHEN isnan(ELEVATORS_MEDI) THEN NULL ELSE ELEVATORS_MEDI END) AS d_54, count(*) FILTER (WHERE (ELEVATORS_MEDI IS NULL OR isnan(ELEVATORS_MEDI))) AS m_54,
  count(DISTINCT CASE WHEN isnan(ENTRANCES_AVG) THEN NULL ELSE ENTRANCES_AVG END) AS d_55, count(*) FILTER (WHERE (ENTRANCES_AVG IS NULL OR isnan(ENTRANCES_AVG))) AS m_55,
  count(DISTINCT CASE WHEN isnan(ENTRANCES_MODE) THEN NULL ELSE ENTRANCES_MODE END) AS d_56, count(*) FILTER (WHERE (ENTRANCES_MODE IS NULL OR isnan(ENTRANCES_MODE))) AS m_56,
  count(DISTINCT CASE WHEN isnan(ENTRANCES_MEDI) THEN NULL ELSE ENTRANCES_MEDI END) AS d_57, count(*) FILTER (WHERE (ENTRANCES_MEDI IS NULL OR isnan(ENTRANCES_MEDI))) AS m_57,
  count(DISTINCT CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END) AS d_58, count(*) FILTER (WHERE (FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) AS m_58,
  count(DISTINCT CASE WHEN isnan(FLOORSMAX_MODE) THEN NULL ELSE FLOORSMAX_MODE END) AS d_59, count(*) FILTER (WHERE (FLOORSMAX_MODE IS NULL OR isnan(FLOORSMAX_MODE))) AS m_59,
  count(DISTINCT CASE WHEN isnan(FLOORSMAX_MEDI) THEN NULL ELSE FLOORSMAX_MEDI END) AS d_60, count(*) FILTER (WHERE (FLOORSMAX_MEDI IS NULL OR isnan(FLOORSMAX_MEDI))) AS m_60,
  count(DISTINCT CASE WHEN isnan(LIVINGAREA_AVG) THEN NULL ELSE LIVINGAREA_AVG END) AS d_61, count(*) FILTER (WHERE (LIVINGAREA_AVG IS NULL OR isnan(LIVINGAREA_AVG))) AS m_61,
  count(DISTINCT CASE WHEN isnan(LIVINGAREA_MODE) THEN NULL ELSE LIVINGAREA_MODE END) AS d_62, count(*) FILTER (WHERE (LIVINGAREA_MODE IS NULL OR isnan(LIVINGAREA_MODE))) AS m_62,
  count(DISTINCT CASE WHEN isnan(LIVINGAREA_MEDI) THEN NULL ELSE LIVINGAREA_MEDI END) AS d_63, count(*) FILTER (WHERE (LIVINGAREA_MEDI IS NULL OR isnan(LIVINGAREA_MEDI))) AS m_63,
  count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_AVG) THEN NULL ELSE NONLIVINGAREA_AVG END) AS d_64, count(*) FILTER (WHERE (NONLIVINGAREA_AVG IS NULL OR isnan(NONLIVINGAREA_AVG))) AS m_64,
  count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_MODE) THEN NULL ELSE NONLIVINGAREA_MODE END) AS d_65, count(*) FILTER (WHERE (NONLIVINGAREA_MODE IS NULL OR isnan(NONLIVINGAREA_MODE))) AS m_65,
  count(DISTINCT CASE WHEN isnan(NONLIVINGAREA_MEDI) THEN NULL ELSE NONLIVINGAREA_MEDI END) AS d_66, count(*) FILTER (WHERE (NONLIVINGAREA_MEDI IS NULL OR isnan(NONLIVINGAREA_MEDI))) AS m_66,
  count(DISTINCT FONDKAPREMONT_MODE) AS d_67, count(*) FILTER (WHERE FONDKAPREMONT_MODE IS NULL) AS m_67,
  count(DISTINCT HOUSETYPE_MODE) AS d_68, count(*) FILTER (WHERE HOUSETYPE_MODE IS NULL) AS m_68,
  count(DISTINCT WALLSMATERIAL_MODE) AS d_69, count(*) FILTER (WHERE WALLSMATERIAL_MODE IS NULL) AS m_69,
  count(DISTINCT EMERGENCYSTATE_MODE) AS d_70, count(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS m_70,
  count(DISTINCT CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) AS d_71, count(*) FILTER (WHERE (OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE))) AS m_71,
  count(DISTINCT CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) AS d_72, count(*) FILTER (WHERE (DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE))) AS m_72,
  count(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS d_73, count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) AS m_73,
  count(DISTINCT FLAG_DOCUMENT_2) AS d_74, count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS m_74,
  count(DISTINCT FLAG_DOCUMENT_3) AS d_75, count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS m_75,
  count(DISTINCT FLAG_DOCUMENT_12) AS d_76, count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) AS m_76,
  count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS d_77, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) AS m_77
  FROM application),
r AS (SELECT unnest([
    {'column': 'SK_ID_CURR', 'null_ratio': m_0 / n},
    {'column': 'TARGET', 'null_ratio': m_1 / n},
    {'column': 'NAME_CONTRACT_TYPE', 'null_ratio': m_2 / n},
    {'column': 'CODE_GENDER', 'null_ratio': m_3 / n},
    {'column': 'FLAG_OWN_CAR', 'null_ratio': m_4 / n},
    {'column': 'FLAG_OWN_REALTY', 'null_ratio': m_5 / n},
    {'column': 'CNT_CHILDREN', 'null_ratio': m_6 / n},
    {'column': 'AMT_INCOME_TOTAL', 'null_ratio': m_7 / n},
    {'column': 'AMT_CREDIT', 'null_ratio': m_8 / n},
    {'column': 'AMT_ANNUITY', 'null_ratio': m_9 / n},
    {'column': 'AMT_GOODS_PRICE', 'null_ratio': m_10 / n},
    {'column': 'NAME_TYPE_SUITE', 'null_ratio': m_11 / n},
    {'column': 'NAME_INCOME_TYPE', 'null_ratio': m_12 / n},
    {'column': 'NAME_EDUCATION_TYPE', 'null_ratio': m_13 / n},
    {'column': 'NAME_FAMILY_STATUS', 'null_ratio': m_14 / n},
    {'column': 'NAME_HOUSING_TYPE', 'null_ratio': m_15 / n},
    {'column': 'REGION_POPULATION_RELATIVE', 'null_ratio': m_16 / n},
    {'column': 'DAYS_BIRTH', 'null_ratio': m_17 / n},
    {'column': 'DAYS_EMPLOYED', 'null_ratio': m_18 / n},
    {'column': 'DAYS_REGISTRATION', 'null_ratio': m_19 / n},
    {'column': 'DAYS_ID_PUBLISH', 'null_ratio': m_20 / n},
    {'column': 'OWN_CAR_AGE', 'null_ratio': m_21 / n},
    {'column': 'FLAG_MOBIL', 'null_ratio': m_22 / n},
    {'column': 'FLAG_EMP_PHONE', 'null_ratio': m_23 / n},
    {'column': 'FLAG_WORK_PHONE', 'null_ratio': m_24 / n},
    {'column': 'FLAG_PHONE', 'null_ratio': m_25 / n},
    {'column': 'FLAG_EMAIL', 'null_ratio': m_26 / n},
    {'column': 'OCCUPATION_TYPE', 'null_ratio': m_27 / n},
    {'column': 'CNT_FAM_MEMBERS', 'null_ratio': m_28 / n},
    {'column': 'REGION_RATING_CLIENT', 'null_ratio': m_29 / n},
    {'column': 'WEEKDAY_APPR_PROCESS_START', 'null_ratio': m_30 / n},
    {'column': 'HOUR_APPR_PROCESS_START', 'null_ratio': m_31 / n},
    {'column': 'REG_CITY_NOT_LIVE_CITY', 'null_ratio': m_32 / n},
    {'column': 'ORGANIZATION_TYPE', 'null_ratio': m_33 / n},
    {'column': 'EXT_SOURCE_1', 'null_ratio': m_34 / n},
    {'column': 'EXT_SOURCE_2', 'null_ratio': m_35 / n},
    {'column': 'EXT_SOURCE_3', 'null_ratio': m_36 / n},
    {'column': 'APARTMENTS_AVG', 'null_ratio': m_37 / n},
    {'column': 'APARTMENTS_MODE', 'null_ratio': m_38 / n},
    {'column': 'APARTMENTS_MEDI', 'null_ratio': m_39 / n},
    {'column': 'BASEMENTAREA_AVG', 'null_ratio': m_40 / n},
    {'column': 'BASEMENTAREA_MODE', 'null_ratio': m_41 / n},
    {'column': 'BASEMENTAREA_MEDI', 'null_ratio': m_42 / n},
    {'column': 'YEARS_BEGINEXPLUATATION_AVG', 'null_ratio': m_43 / n},
    {'column': 'YEARS_BEGINEXPLUATATION_MODE', 'null_ratio': m_44 / n},
    {'column': 'YEARS_BEGINEXPLUATATION_MEDI', 'null_ratio': m_45 / n},
    {'column': 'YEARS_BUILD_AVG', 'null_ratio': m_46 / n},
    {'column': 'YEARS_BUILD_MODE', 'null_ratio': m_47 / n},
    {'column': 'YEARS_BUILD_MEDI', 'null_ratio': m_48 / n},
    {'column': 'COMMONAREA_AVG', 'null_ratio': m_49 / n},
    {'column': 'COMMONAREA_MODE', 'null_ratio': m_50 / n},
    {'column': 'COMMONAREA_MEDI', 'null_ratio': m_51 / n},
    {'column': 'ELEVATORS_AVG', 'null_ratio': m_52 / n},
    {'column': 'ELEVATORS_MODE', 'null_ratio': m_53 / n},
    {'column': 'ELEVATORS_MEDI', 'null_ratio': m_54 / n},
    {'column': 'ENTRANCES_AVG', 'null_ratio': m_55 / n},
    {'column': 'ENTRANCES_MODE', 'null_ratio': m_56 / n},
    {'column': 'ENTRANCES_MEDI', 'null_ratio': m_57 / n},
    {'column': 'FLOORSMAX_AVG', 'null_ratio': m_58 / n},
    {'column': 'FLOORSMAX_MODE', 'null_ratio': m_59 / n},
    {'column': 'FLOORSMAX_MEDI', 'null_ratio': m_60 / n},
    {'column': 'LIVINGAREA_AVG', 'null_ratio': m_61 / n},
    {'column': 'LIVINGAREA_MODE', 'null_ratio': m_62 / n},
    {'column': 'LIVINGAREA_MEDI', 'null_ratio': m_63 / n},
    {'column': 'NONLIVINGAREA_AVG', 'null_ratio': m_64 / n},
    {'column': 'NONLIVINGAREA_MODE', 'null_ratio': m_65 / n},
    {'column': 'NONLIVINGAREA_MEDI', 'null_ratio': m_66 / n},
    {'column': 'FONDKAPREMONT_MODE', 'null_ratio': m_67 / n},
    {'column': 'HOUSETYPE_MODE', 'null_ratio': m_68 / n},
    {'column': 'WALLSMATERIAL_MODE', 'null_ratio': m_69 / n},
    {'column': 'EMERGENCYSTATE_MODE', 'null_ratio': m_70 / n},
    {'column': 'OBS_30_CNT_SOCIAL_CIRCLE', 'null_ratio': m_71 / n},
    {'column': 'DEF_30_CNT_SOCIAL_CIRCLE', 'null_ratio': m_72 / n},
    {'column': 'DAYS_LAST_PHONE_CHANGE', 'null_ratio': m_73 / n},
    {'column': 'FLAG_DOCUMENT_2', 'null_ratio': m_74 / n},
    {'column': 'FLAG_DOCUMENT_3', 'null_ratio': m_75 / n},
    {'column': 'FLAG_DOCUMENT_12', 'null_ratio': m_76 / n},
    {'column': 'AMT_REQ_CREDIT_BUREAU_YEAR', 'null_ratio': m_77 / n}
  ]) AS e FROM s),
top AS (SELECT list({'column': e['column'], 'null_ratio': e['null_ratio']} ORDER BY e['null_ratio'] DESC, e['column']) AS l FROM r)
SELECT CAST(n AS BIGINT) AS n_rows, CAST(78 AS BIGINT) AS n_columns, ['SK_ID_CURR'] AS id_columns,
       CAST(CASE WHEN d_0 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_1 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_2 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_3 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_4 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_5 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_6 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_7 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_8 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_9 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_10 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_11 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_12 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_13 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_14 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_15 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_16 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_17 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_18 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_19 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_20 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_21 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_22 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_23 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_24 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_25 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_26 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_27 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_28 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_29 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_30 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_31 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_32 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_33 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_34 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_35 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_36 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_37 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_38 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_39 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_40 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_41 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_42 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_43 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_44 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_45 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_46 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_47 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_48 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_49 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_50 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_51 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_52 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_53 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_54 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_55 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_56 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_57 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_58 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_59 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_60 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_61 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_62 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_63 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_64 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_65 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_66 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_67 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_68 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_69 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_70 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_71 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_72 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_73 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_74 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_75 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_76 <= 1 THEN 1 ELSE 0 END + CASE WHEN d_77 <= 1 THEN 1 ELSE 0 END AS BIGINT) AS n_constant_columns, list_slice(top.l, 1, 10) AS top_null_columns
FROM s, top
