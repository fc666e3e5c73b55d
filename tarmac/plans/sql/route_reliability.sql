SELECT AIRLINE AS airline, ORIGIN_AIRPORT AS origin_airport, DESTINATION_AIRPORT AS destination_airport,
       count(*) AS flights, count(*) FILTER (CANCELLED = 1) AS cancelled,
       quantile_disc(ARRIVAL_DELAY, 0.5) AS median_delay, quantile_disc(ARRIVAL_DELAY, 0.9) AS p90_delay
FROM flights GROUP BY ALL
