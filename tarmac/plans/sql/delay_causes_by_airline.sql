SELECT airlines.AIRLINE AS airline, s.air_system_delay, s.security_delay, s.airline_delay, s.late_aircraft_delay, s.weather_delay
FROM (SELECT AIRLINE,
       CAST(sum(AIR_SYSTEM_DELAY) AS BIGINT) AS air_system_delay,
       CAST(sum(SECURITY_DELAY) AS BIGINT) AS security_delay,
       CAST(sum(AIRLINE_DELAY) AS BIGINT) AS airline_delay,
       CAST(sum(LATE_AIRCRAFT_DELAY) AS BIGINT) AS late_aircraft_delay,
       CAST(sum(WEATHER_DELAY) AS BIGINT) AS weather_delay
      FROM flights GROUP BY AIRLINE) s
JOIN airlines ON airlines.IATA_CODE = s.AIRLINE
