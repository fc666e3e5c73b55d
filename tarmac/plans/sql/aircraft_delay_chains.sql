WITH records AS (
  SELECT *, rank() OVER (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY, SCHEDULED_DEPARTURE ORDER BY LOADED_AT DESC) AS age
  FROM flights WHERE TAIL_NUMBER IS NOT NULL
), legs AS (
  SELECT TAIL_NUMBER, YEAR, MONTH, DAY, SCHEDULED_DEPARTURE,
         max(greatest(coalesce(DEPARTURE_DELAY, 0), coalesce(ARRIVAL_DELAY, 0))) AS delay
  FROM records WHERE age = 1 GROUP BY ALL HAVING max(CANCELLED) = 0
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY SCHEDULED_DEPARTURE)
            - row_number() OVER (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY, delay > 0 ORDER BY SCHEDULED_DEPARTURE) AS run
  FROM legs
)
SELECT TAIL_NUMBER AS tail_number, YEAR AS year, MONTH AS month, DAY AS day,
       min(SCHEDULED_DEPARTURE) AS first_departure, max(SCHEDULED_DEPARTURE) AS last_departure,
       count(*) AS legs, max(delay) AS worst_delay
FROM numbered WHERE delay > 0 GROUP BY TAIL_NUMBER, YEAR, MONTH, DAY, run HAVING count(*) >= 2
