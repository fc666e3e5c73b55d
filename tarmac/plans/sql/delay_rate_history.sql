WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(LOADED_AT)), date_trunc('month', max(LOADED_AT)),
                                INTERVAL 1 MONTH)) AS m
  FROM flights
), known AS (
  SELECT m, AIRLINE, coalesce(DEPARTURE_DELAY, 0) > 0 OR coalesce(ARRIVAL_DELAY, 0) > 0 AS late,
         rank() OVER (PARTITION BY m, YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE
                      ORDER BY LOADED_AT DESC) AS age,
         (YEAR, MONTH, DAY, FLIGHT_NUMBER, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE) AS flight
  FROM months JOIN flights ON LOADED_AT < m + INTERVAL 1 MONTH
), judged AS (
  SELECT m, AIRLINE, flight, bool_or(late) AS late FROM known WHERE age = 1 GROUP BY ALL
)
SELECT last_day(m) AS as_of, AIRLINE AS airline, count(*) FILTER (late) AS delayed, count(*) AS flights,
       count(*) FILTER (late) / count(*) AS delay_fraction
FROM judged GROUP BY m, AIRLINE
