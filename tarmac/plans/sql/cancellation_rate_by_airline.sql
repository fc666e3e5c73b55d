WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, count(*) AS flights
  FROM flights GROUP BY AIRLINE
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline,
       c.cancelled, c.flights, c.cancelled / c.flights AS cancel_fraction
FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
