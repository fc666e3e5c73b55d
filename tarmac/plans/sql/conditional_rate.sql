SELECT AIRLINE, count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false)) AS delayed, count(*) AS flights,
       (count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false))) / count(*) AS delay_fraction
FROM flights GROUP BY AIRLINE
