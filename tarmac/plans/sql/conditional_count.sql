SELECT AIRLINE, count(*) FILTER (WHERE (COALESCE(DEPARTURE_DELAY, 0) > 0 OR COALESCE(ARRIVAL_DELAY, 0) > 0)) AS delayed FROM flights GROUP BY AIRLINE
