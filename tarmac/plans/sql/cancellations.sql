WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT ORIGIN_AIRPORT,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'A') AS carrier,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'B') AS weather,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'C') AS national_air_system,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'D') AS security
  FROM flights WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '') GROUP BY ORIGIN_AIRPORT
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport,
         carrier + weather + national_air_system + security AS cancelled,
         carrier, weather, national_air_system, security
  FROM counts c LEFT JOIN airport_current d ON d.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT * FROM report
