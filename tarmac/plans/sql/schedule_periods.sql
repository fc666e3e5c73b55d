WITH dates AS (
    SELECT DISTINCT AIRLINE AS airline, FLIGHT_NUMBER AS flight_number, make_date(YEAR, MONTH, DAY) AS d FROM flights
), marked AS (
    SELECT *, d - 7 * CAST(row_number() OVER (PARTITION BY airline, flight_number, isodow(d) ORDER BY d) AS INT) AS run
    FROM dates
), runs AS (
    SELECT airline, flight_number, isodow(d) AS weekday, min(d) AS first_date, max(d) AS last_date, count(*) AS n
    FROM marked GROUP BY airline, flight_number, isodow(d), run
)
SELECT airline, flight_number, min(first_date) AS first_date, max(last_date) AS last_date,
       string_agg(CAST(weekday AS VARCHAR), '' ORDER BY weekday) AS weekdays, CAST(sum(n) AS BIGINT) AS service_dates
FROM runs GROUP BY airline, flight_number, date_trunc('week', runs.first_date), date_trunc('week', runs.last_date)
