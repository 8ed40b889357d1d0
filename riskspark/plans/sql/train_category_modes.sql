-- Most frequent value of each string applicant column over labelled applicants; smallest wins ties.
WITH fit AS (SELECT * FROM application WHERE TARGET IN (0, 1))
SELECT * FROM (SELECT 'NAME_CONTRACT_TYPE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT NAME_CONTRACT_TYPE AS v, count(*) AS n FROM fit WHERE NAME_CONTRACT_TYPE IS NOT NULL
                                    GROUP BY NAME_CONTRACT_TYPE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'CODE_GENDER' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT CODE_GENDER AS v, count(*) AS n FROM fit WHERE CODE_GENDER IS NOT NULL
                                    GROUP BY CODE_GENDER ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'FLAG_OWN_CAR' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT FLAG_OWN_CAR AS v, count(*) AS n FROM fit WHERE FLAG_OWN_CAR IS NOT NULL
                                    GROUP BY FLAG_OWN_CAR ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'FLAG_OWN_REALTY' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT FLAG_OWN_REALTY AS v, count(*) AS n FROM fit WHERE FLAG_OWN_REALTY IS NOT NULL
                                    GROUP BY FLAG_OWN_REALTY ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'NAME_TYPE_SUITE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT NAME_TYPE_SUITE AS v, count(*) AS n FROM fit WHERE NAME_TYPE_SUITE IS NOT NULL
                                    GROUP BY NAME_TYPE_SUITE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'NAME_INCOME_TYPE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT NAME_INCOME_TYPE AS v, count(*) AS n FROM fit WHERE NAME_INCOME_TYPE IS NOT NULL
                                    GROUP BY NAME_INCOME_TYPE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'NAME_EDUCATION_TYPE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT NAME_EDUCATION_TYPE AS v, count(*) AS n FROM fit WHERE NAME_EDUCATION_TYPE IS NOT NULL
                                    GROUP BY NAME_EDUCATION_TYPE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'NAME_FAMILY_STATUS' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT NAME_FAMILY_STATUS AS v, count(*) AS n FROM fit WHERE NAME_FAMILY_STATUS IS NOT NULL
                                    GROUP BY NAME_FAMILY_STATUS ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'NAME_HOUSING_TYPE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT NAME_HOUSING_TYPE AS v, count(*) AS n FROM fit WHERE NAME_HOUSING_TYPE IS NOT NULL
                                    GROUP BY NAME_HOUSING_TYPE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'OCCUPATION_TYPE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT OCCUPATION_TYPE AS v, count(*) AS n FROM fit WHERE OCCUPATION_TYPE IS NOT NULL
                                    GROUP BY OCCUPATION_TYPE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'WEEKDAY_APPR_PROCESS_START' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT WEEKDAY_APPR_PROCESS_START AS v, count(*) AS n FROM fit WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
                                    GROUP BY WEEKDAY_APPR_PROCESS_START ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'ORGANIZATION_TYPE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT ORGANIZATION_TYPE AS v, count(*) AS n FROM fit WHERE ORGANIZATION_TYPE IS NOT NULL
                                    GROUP BY ORGANIZATION_TYPE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'FONDKAPREMONT_MODE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT FONDKAPREMONT_MODE AS v, count(*) AS n FROM fit WHERE FONDKAPREMONT_MODE IS NOT NULL
                                    GROUP BY FONDKAPREMONT_MODE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'HOUSETYPE_MODE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT HOUSETYPE_MODE AS v, count(*) AS n FROM fit WHERE HOUSETYPE_MODE IS NOT NULL
                                    GROUP BY HOUSETYPE_MODE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'WALLSMATERIAL_MODE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT WALLSMATERIAL_MODE AS v, count(*) AS n FROM fit WHERE WALLSMATERIAL_MODE IS NOT NULL
                                    GROUP BY WALLSMATERIAL_MODE ORDER BY n DESC, v LIMIT 1) m ON true)
UNION ALL
SELECT * FROM (SELECT 'EMERGENCYSTATE_MODE' AS column, m.v AS mode, CAST(coalesce(m.n, 0) AS BIGINT) AS count
FROM (SELECT 1 AS one) x LEFT JOIN (SELECT EMERGENCYSTATE_MODE AS v, count(*) AS n FROM fit WHERE EMERGENCYSTATE_MODE IS NOT NULL
                                    GROUP BY EMERGENCYSTATE_MODE ORDER BY n DESC, v LIMIT 1) m ON true)
