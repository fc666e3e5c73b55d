SELECT AIRLINE AS airline, count(*) AS flights,
       count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false)) AS late_departure_first,
       count(*) FILTER (WHERE (COALESCE(DEPARTURE_DELAY, 0) > 0 OR COALESCE(ARRIVAL_DELAY, 0) > 0)) AS late_either,
       count(*) FILTER (WHERE DEPARTURE_DELAY <= 0 AND ARRIVAL_DELAY > 0) AS left_on_time_arrived_late
FROM flights GROUP BY AIRLINE
