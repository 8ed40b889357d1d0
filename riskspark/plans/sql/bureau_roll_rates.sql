-- Moves of bureau credits between delay severities from one month to the next, and their shares.
WITH months AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE,
         max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) ELSE 0 END) AS severity
  FROM bureau_balance GROUP BY ALL),
moves AS (
  SELECT a.severity AS from_severity, b.severity AS to_severity, count(*) AS moves
  FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
  GROUP BY ALL),
pairs AS (
  SELECT CAST(f.i AS INTEGER) AS from_severity, CAST(t.i AS INTEGER) AS to_severity
  FROM range(6) f(i), range(6) t(i))
SELECT from_severity, to_severity, coalesce(moves, 0) AS moves,
       coalesce(moves, 0) / nullif(sum(coalesce(moves, 0)) OVER (PARTITION BY from_severity), 0) AS share
FROM pairs LEFT JOIN moves USING (from_severity, to_severity)
