SELECT DISTINCT AIRLINE AS airline, ORIGIN_AIRPORT AS origin_airport, DESTINATION_AIRPORT AS destination_airport
FROM flights
