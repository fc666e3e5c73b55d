SELECT ORIGIN_AIRPORT,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS carrier,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS weather,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS national_air_system,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS security,
       count(*) FILTER (WHERE CANCELLATION_REASON IN ('A', 'B', 'C', 'D')) AS total
FROM flights GROUP BY ORIGIN_AIRPORT
