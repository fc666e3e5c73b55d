SELECT YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT, count(*) AS flights FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
