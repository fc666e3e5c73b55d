WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
)
SELECT f.YEAR, f.MONTH, f.DAY, f.DAY_OF_WEEK, f.AIRLINE, f.FLIGHT_NUMBER, f.TAIL_NUMBER, f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT, f.SCHEDULED_DEPARTURE, f.DEPARTURE_TIME, f.DEPARTURE_DELAY, f.DISTANCE, f.ARRIVAL_DELAY, f.DIVERTED, f.CANCELLED, f.CANCELLATION_REASON, f.AIR_SYSTEM_DELAY, f.SECURITY_DELAY, f.AIRLINE_DELAY, f.LATE_AIRCRAFT_DELAY, f.WEATHER_DELAY, f.SOURCE_FILE, f.LOADED_AT,
       CASE WHEN al.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE al.AIRLINE END AS airline_name, CASE WHEN ap.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE ap.AIRPORT END AS origin_name
FROM flights f
LEFT JOIN airline_current al ON al.IATA_CODE = f.AIRLINE
LEFT JOIN airport_current ap ON ap.IATA_CODE = f.ORIGIN_AIRPORT
