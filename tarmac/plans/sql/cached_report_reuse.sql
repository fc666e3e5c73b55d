WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT, count(*) AS flights
  FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
),
monthly AS (
  SELECT CASE WHEN al.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE al.AIRLINE END AS airline, CASE WHEN ap.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE ap.AIRPORT END AS airport,
         c.YEAR AS year, c.MONTH AS month, c.flights
  FROM counts c
  LEFT JOIN airline_current al ON al.IATA_CODE = c.AIRLINE
  LEFT JOIN airport_current ap ON ap.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT airline, airport, year, month, flights, '2015' AS view FROM monthly WHERE year = 2015
UNION ALL
SELECT airline, airport, year, month, flights, 'march' AS view FROM monthly WHERE month = 3
