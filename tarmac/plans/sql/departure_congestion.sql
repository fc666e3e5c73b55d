WITH due AS (
    SELECT DISTINCT YEAR AS year, MONTH AS month, DAY AS day, AIRLINE AS airline, FLIGHT_NUMBER AS flight_number,
           ORIGIN_AIRPORT AS origin_airport, SCHEDULED_DEPARTURE AS scheduled_departure,
           epoch(make_date(YEAR, MONTH, DAY)) / 60 + SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 AS minute_due
    FROM flights
)
SELECT * EXCLUDE (minute_due), count(*) OVER (PARTITION BY origin_airport ORDER BY minute_due RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING)
       - 1 AS nearby_departures
FROM due
