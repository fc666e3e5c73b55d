WITH versions AS (SELECT DISTINCT YEAR, MONTH, DAY, DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, DISTANCE, ARRIVAL_DELAY, DIVERTED, CANCELLED, CANCELLATION_REASON, AIR_SYSTEM_DELAY, SECURITY_DELAY, AIRLINE_DELAY, LATE_AIRCRAFT_DELAY, WEATHER_DELAY, SOURCE_FILE, LOADED_AT FROM flights),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE ORDER BY LOADED_AT DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, TAIL_NUMBER DESC NULLS LAST, DESTINATION_AIRPORT DESC NULLS LAST, DEPARTURE_TIME DESC NULLS LAST, DEPARTURE_DELAY DESC NULLS LAST, DISTANCE DESC NULLS LAST, ARRIVAL_DELAY DESC NULLS LAST, DIVERTED DESC NULLS LAST, CANCELLED DESC NULLS LAST, CANCELLATION_REASON DESC NULLS LAST, AIR_SYSTEM_DELAY DESC NULLS LAST, SECURITY_DELAY DESC NULLS LAST, AIRLINE_DELAY DESC NULLS LAST, LATE_AIRCRAFT_DELAY DESC NULLS LAST, WEATHER_DELAY DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE) AS versions
  FROM versions
)
SELECT l.YEAR, l.MONTH, l.DAY, l.AIRLINE, l.FLIGHT_NUMBER, l.ORIGIN_AIRPORT, l.SCHEDULED_DEPARTURE, l.versions,
       p.LOADED_AT AS previous_loaded_at, l.LOADED_AT AS latest_loaded_at,
       concat_ws(',', CASE WHEN l.DAY_OF_WEEK IS DISTINCT FROM p.DAY_OF_WEEK THEN 'DAY_OF_WEEK' END,
                 CASE WHEN l.TAIL_NUMBER IS DISTINCT FROM p.TAIL_NUMBER THEN 'TAIL_NUMBER' END,
                 CASE WHEN l.DESTINATION_AIRPORT IS DISTINCT FROM p.DESTINATION_AIRPORT THEN 'DESTINATION_AIRPORT' END,
                 CASE WHEN l.DEPARTURE_TIME IS DISTINCT FROM p.DEPARTURE_TIME THEN 'DEPARTURE_TIME' END,
                 CASE WHEN l.DEPARTURE_DELAY IS DISTINCT FROM p.DEPARTURE_DELAY THEN 'DEPARTURE_DELAY' END,
                 CASE WHEN l.DISTANCE IS DISTINCT FROM p.DISTANCE THEN 'DISTANCE' END,
                 CASE WHEN l.ARRIVAL_DELAY IS DISTINCT FROM p.ARRIVAL_DELAY THEN 'ARRIVAL_DELAY' END,
                 CASE WHEN l.DIVERTED IS DISTINCT FROM p.DIVERTED THEN 'DIVERTED' END,
                 CASE WHEN l.CANCELLED IS DISTINCT FROM p.CANCELLED THEN 'CANCELLED' END,
                 CASE WHEN l.CANCELLATION_REASON IS DISTINCT FROM p.CANCELLATION_REASON THEN 'CANCELLATION_REASON' END,
                 CASE WHEN l.AIR_SYSTEM_DELAY IS DISTINCT FROM p.AIR_SYSTEM_DELAY THEN 'AIR_SYSTEM_DELAY' END,
                 CASE WHEN l.SECURITY_DELAY IS DISTINCT FROM p.SECURITY_DELAY THEN 'SECURITY_DELAY' END,
                 CASE WHEN l.AIRLINE_DELAY IS DISTINCT FROM p.AIRLINE_DELAY THEN 'AIRLINE_DELAY' END,
                 CASE WHEN l.LATE_AIRCRAFT_DELAY IS DISTINCT FROM p.LATE_AIRCRAFT_DELAY THEN 'LATE_AIRCRAFT_DELAY' END,
                 CASE WHEN l.WEATHER_DELAY IS DISTINCT FROM p.WEATHER_DELAY THEN 'WEATHER_DELAY' END) AS changed
FROM ranked l JOIN ranked p ON l.YEAR IS NOT DISTINCT FROM p.YEAR AND l.MONTH IS NOT DISTINCT FROM p.MONTH AND l.DAY IS NOT DISTINCT FROM p.DAY AND l.AIRLINE IS NOT DISTINCT FROM p.AIRLINE AND l.FLIGHT_NUMBER IS NOT DISTINCT FROM p.FLIGHT_NUMBER AND l.ORIGIN_AIRPORT IS NOT DISTINCT FROM p.ORIGIN_AIRPORT AND l.SCHEDULED_DEPARTURE IS NOT DISTINCT FROM p.SCHEDULED_DEPARTURE AND p.rn = 2
WHERE l.rn = 1 AND l.versions >= 2
