-- Sorted distinct values of each string column over labelled applicants (mode filling adds none).
WITH fit AS (SELECT * FROM application WHERE TARGET IN (0, 1))
SELECT * FROM (SELECT 'NAME_CONTRACT_TYPE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT NAME_CONTRACT_TYPE AS v FROM fit WHERE NAME_CONTRACT_TYPE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'CODE_GENDER' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT CODE_GENDER AS v FROM fit WHERE CODE_GENDER IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'FLAG_OWN_CAR' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT FLAG_OWN_CAR AS v FROM fit WHERE FLAG_OWN_CAR IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'FLAG_OWN_REALTY' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT FLAG_OWN_REALTY AS v FROM fit WHERE FLAG_OWN_REALTY IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'NAME_TYPE_SUITE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT NAME_TYPE_SUITE AS v FROM fit WHERE NAME_TYPE_SUITE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'NAME_INCOME_TYPE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT NAME_INCOME_TYPE AS v FROM fit WHERE NAME_INCOME_TYPE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'NAME_EDUCATION_TYPE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS v FROM fit WHERE NAME_EDUCATION_TYPE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'NAME_FAMILY_STATUS' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT NAME_FAMILY_STATUS AS v FROM fit WHERE NAME_FAMILY_STATUS IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'NAME_HOUSING_TYPE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT NAME_HOUSING_TYPE AS v FROM fit WHERE NAME_HOUSING_TYPE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'OCCUPATION_TYPE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT OCCUPATION_TYPE AS v FROM fit WHERE OCCUPATION_TYPE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'WEEKDAY_APPR_PROCESS_START' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT WEEKDAY_APPR_PROCESS_START AS v FROM fit WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'ORGANIZATION_TYPE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT ORGANIZATION_TYPE AS v FROM fit WHERE ORGANIZATION_TYPE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'FONDKAPREMONT_MODE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT FONDKAPREMONT_MODE AS v FROM fit WHERE FONDKAPREMONT_MODE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'HOUSETYPE_MODE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT HOUSETYPE_MODE AS v FROM fit WHERE HOUSETYPE_MODE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'WALLSMATERIAL_MODE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT WALLSMATERIAL_MODE AS v FROM fit WHERE WALLSMATERIAL_MODE IS NOT NULL))
UNION ALL
SELECT * FROM (SELECT 'EMERGENCYSTATE_MODE' AS column, v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT EMERGENCYSTATE_MODE AS v FROM fit WHERE EMERGENCYSTATE_MODE IS NOT NULL))
