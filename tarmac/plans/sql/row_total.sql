SELECT ORIGIN_AIRPORT,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'A') AS carrier,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'B') AS weather,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'C') AS national_air_system,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'D') AS security,
       count(*) AS cancelled
FROM flights WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '') GROUP BY ORIGIN_AIRPORT
