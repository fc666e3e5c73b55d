WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT YEAR, MONTH, AIRLINE, count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false)) AS delayed, count(*) AS flights
  FROM flights GROUP BY YEAR, MONTH, AIRLINE
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline, c.YEAR AS year, c.MONTH AS month, c.delayed, c.flights,
       c.delayed / c.flights AS delay_fraction
FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
