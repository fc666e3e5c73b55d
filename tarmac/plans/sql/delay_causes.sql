WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
sums AS (
  SELECT ORIGIN_AIRPORT,
       CAST(sum(AIR_SYSTEM_DELAY) AS BIGINT) AS air_system_delay,
       CAST(sum(SECURITY_DELAY) AS BIGINT) AS security_delay,
       CAST(sum(AIRLINE_DELAY) AS BIGINT) AS airline_delay,
       CAST(sum(LATE_AIRCRAFT_DELAY) AS BIGINT) AS late_aircraft_delay,
       CAST(sum(WEATHER_DELAY) AS BIGINT) AS weather_delay
  FROM flights GROUP BY ORIGIN_AIRPORT
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay
  FROM sums s LEFT JOIN airport_current d ON d.IATA_CODE = s.ORIGIN_AIRPORT
)
SELECT * FROM report
