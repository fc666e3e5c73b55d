WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, count(*) AS unique_routes
  FROM (SELECT DISTINCT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM flights) r
  GROUP BY AIRLINE
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline, c.unique_routes
  FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
)
SELECT * FROM report ORDER BY unique_routes DESC
