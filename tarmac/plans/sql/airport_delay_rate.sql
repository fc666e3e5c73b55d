WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT ORIGIN_AIRPORT, count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false)) AS delayed, count(*) AS flights
  FROM flights  GROUP BY ORIGIN_AIRPORT
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport, c.delayed, c.flights, c.delayed / c.flights AS delay_fraction
FROM counts c LEFT JOIN airport_current d ON d.IATA_CODE = c.ORIGIN_AIRPORT
