-- a CSV field that is empty reads back as NULL
SELECT YEAR,
       MONTH,
       DAY,
       DAY_OF_WEEK,
       NULLIF(AIRLINE, '') AS AIRLINE,
       FLIGHT_NUMBER,
       NULLIF(TAIL_NUMBER, '') AS TAIL_NUMBER,
       NULLIF(ORIGIN_AIRPORT, '') AS ORIGIN_AIRPORT,
       NULLIF(DESTINATION_AIRPORT, '') AS DESTINATION_AIRPORT,
       SCHEDULED_DEPARTURE,
       DEPARTURE_TIME,
       DEPARTURE_DELAY,
       DISTANCE,
       ARRIVAL_DELAY,
       DIVERTED,
       CANCELLED,
       NULLIF(CANCELLATION_REASON, '') AS CANCELLATION_REASON,
       AIR_SYSTEM_DELAY,
       SECURITY_DELAY,
       AIRLINE_DELAY,
       LATE_AIRCRAFT_DELAY,
       WEATHER_DELAY
FROM flights
