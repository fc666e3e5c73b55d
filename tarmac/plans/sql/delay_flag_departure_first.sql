SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE, LOADED_AT, COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false) AS late FROM flights
