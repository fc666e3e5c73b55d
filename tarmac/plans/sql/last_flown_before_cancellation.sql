WITH newest AS (
    SELECT * FROM flights WHERE DESTINATION_AIRPORT IS NOT NULL
    QUALIFY LOADED_AT = max(LOADED_AT) OVER (PARTITION BY YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT,
                                             SCHEDULED_DEPARTURE, DESTINATION_AIRPORT)
), due AS (
    SELECT YEAR AS year, MONTH AS month, DAY AS day, AIRLINE AS airline, FLIGHT_NUMBER AS flight_number,
           ORIGIN_AIRPORT AS origin_airport, SCHEDULED_DEPARTURE AS scheduled_departure,
           DESTINATION_AIRPORT AS destination_airport, bool_or(CANCELLED = 1) AS cancelled,
           {'d': make_date(YEAR, MONTH, DAY), 't': SCHEDULED_DEPARTURE} AS due_at
    FROM newest GROUP BY ALL
), flown AS (SELECT DISTINCT origin_airport AS o, destination_airport AS e, due_at AS f FROM due WHERE NOT cancelled),
neighbours AS (
    SELECT due.*, max(f) FILTER (f < due_at) AS l, min(f) FILTER (f > due_at) AS n
    FROM due LEFT JOIN flown ON o = origin_airport AND e = destination_airport WHERE cancelled GROUP BY ALL
)
SELECT * EXCLUDE (cancelled, due_at, l, n), l.d AS last_date, l.t AS last_departure, n.d AS next_date, n.t AS next_departure
FROM neighbours
