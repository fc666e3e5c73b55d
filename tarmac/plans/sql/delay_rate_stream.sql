SELECT AIRLINE AS airline, count(*) FILTER (WHERE (COALESCE(DEPARTURE_DELAY, 0) > 0 OR COALESCE(ARRIVAL_DELAY, 0) > 0)) AS delayed, count(*) AS flights,
       (count(*) FILTER (WHERE (COALESCE(DEPARTURE_DELAY, 0) > 0 OR COALESCE(ARRIVAL_DELAY, 0) > 0))) / count(*) AS delay_fraction
FROM flights GROUP BY AIRLINE
