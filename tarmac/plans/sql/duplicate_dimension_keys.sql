WITH airline_rows AS (SELECT IATA_CODE, AIRLINE AS name, row_number() OVER () AS stored FROM airlines),
airport_rows AS (SELECT IATA_CODE, AIRPORT AS name, row_number() OVER () AS stored FROM airports),
tagged AS (
  SELECT 'airlines' AS dimension, * FROM airline_rows
  UNION ALL
  SELECT 'airports', * FROM airport_rows
)
SELECT dimension, IATA_CODE AS code, count(*) AS listed,
       (array_agg(name ORDER BY stored DESC))[1] AS current_name
FROM tagged GROUP BY dimension, IATA_CODE HAVING count(*) > 1
