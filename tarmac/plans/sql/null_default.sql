SELECT COALESCE(DEPARTURE_DELAY, 0) AS DEPARTURE_DELAY, COALESCE(ARRIVAL_DELAY, 0) AS ARRIVAL_DELAY FROM flights
