SELECT DEPARTURE_DELAY, ARRIVAL_DELAY FROM flights
