SELECT ORIGIN_AIRPORT AS origin_airport,
       count(*) FILTER (WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '')) AS cancelled,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS carrier,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS weather,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS national_air_system,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS security
FROM flights GROUP BY ORIGIN_AIRPORT
