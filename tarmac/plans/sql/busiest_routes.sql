WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS flights
  FROM flights GROUP BY AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY AIRLINE ORDER BY flights DESC,
                               ORIGIN_AIRPORT ASC NULLS FIRST, DESTINATION_AIRPORT ASC NULLS FIRST) AS rank
  FROM counts
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline,
       r.ORIGIN_AIRPORT AS origin_airport, r.DESTINATION_AIRPORT AS destination_airport, r.flights,
       CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN airline_current d ON d.IATA_CODE = r.AIRLINE
WHERE r.rank <= 5
