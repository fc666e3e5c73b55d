SELECT 1 AS position, 'ALL' AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER), CAST(v AS VARCHAR)
FROM (SELECT DISTINCT AIRLINE AS v FROM airlines)
