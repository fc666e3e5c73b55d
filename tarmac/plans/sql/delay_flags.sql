SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE, LOADED_AT,
       COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false) AS late_departure_first,
       (COALESCE(DEPARTURE_DELAY, 0) > 0 OR COALESCE(ARRIVAL_DELAY, 0) > 0) AS late_either
FROM flights
