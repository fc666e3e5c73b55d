SELECT YEAR AS year, MONTH AS month, AIRLINE AS airline, ORIGIN_AIRPORT AS origin_airport, count(*) AS flights
FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
