SELECT c.AIRLINE, c.flights, airlines.AIRLINE AS airline_name
FROM (SELECT AIRLINE, count(*) AS flights FROM flights GROUP BY AIRLINE) c
JOIN airlines ON airlines.IATA_CODE = c.AIRLINE
