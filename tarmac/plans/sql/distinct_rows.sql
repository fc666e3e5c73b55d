SELECT DISTINCT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM flights
