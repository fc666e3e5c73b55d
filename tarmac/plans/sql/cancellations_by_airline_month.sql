SELECT airlines.AIRLINE AS airline, c.YEAR AS year, c.MONTH AS month, c.cancelled, c.carrier, c.weather,
       c.national_air_system, c.security
FROM (SELECT YEAR, MONTH, AIRLINE,
             count(*) FILTER (WHERE CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '') AS cancelled,
             count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS carrier,
             count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS weather,
             count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS national_air_system,
             count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS security
      FROM flights GROUP BY YEAR, MONTH, AIRLINE) c
JOIN airlines ON airlines.IATA_CODE = c.AIRLINE
