SELECT v.*,
       min(LOADED_AT) OVER (
           PARTITION BY YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE
           ORDER BY epoch_us(LOADED_AT) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
FROM (SELECT DISTINCT YEAR, MONTH, DAY, DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT,
             DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, DISTANCE, ARRIVAL_DELAY, DIVERTED,
             CANCELLED, CANCELLATION_REASON, AIR_SYSTEM_DELAY, SECURITY_DELAY, AIRLINE_DELAY, LATE_AIRCRAFT_DELAY,
             WEATHER_DELAY, SOURCE_FILE, LOADED_AT
      FROM flights) AS v
