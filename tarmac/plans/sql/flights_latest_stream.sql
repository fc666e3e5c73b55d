-- one row per flight identity: the greatest LOADED_AT, ties going to the greatest whole row
SELECT YEAR, MONTH, DAY, DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, DISTANCE, ARRIVAL_DELAY, DIVERTED, CANCELLED, CANCELLATION_REASON, AIR_SYSTEM_DELAY, SECURITY_DELAY, AIRLINE_DELAY, LATE_AIRCRAFT_DELAY, WEATHER_DELAY, SOURCE_FILE, LOADED_AT
FROM flights
QUALIFY row_number() OVER (PARTITION BY YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE ORDER BY LOADED_AT DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, TAIL_NUMBER DESC NULLS LAST, DESTINATION_AIRPORT DESC NULLS LAST, DEPARTURE_TIME DESC NULLS LAST, DEPARTURE_DELAY DESC NULLS LAST, DISTANCE DESC NULLS LAST, ARRIVAL_DELAY DESC NULLS LAST, DIVERTED DESC NULLS LAST, CANCELLED DESC NULLS LAST, CANCELLATION_REASON DESC NULLS LAST, AIR_SYSTEM_DELAY DESC NULLS LAST, SECURITY_DELAY DESC NULLS LAST, AIRLINE_DELAY DESC NULLS LAST, LATE_AIRCRAFT_DELAY DESC NULLS LAST, WEATHER_DELAY DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST) = 1
