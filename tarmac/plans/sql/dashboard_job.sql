-- rows of every dashboard output, each as its own query defines it
SELECT 'monthly_flights' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT, count(*) AS flights
  FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
),
monthly AS (
  SELECT CASE WHEN al.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE al.AIRLINE END AS airline, CASE WHEN ap.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE ap.AIRPORT END AS airport,
         c.YEAR AS year, c.MONTH AS month, c.flights
  FROM counts c
  LEFT JOIN airline_current al ON al.IATA_CODE = c.AIRLINE
  LEFT JOIN airport_current ap ON ap.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT airline, airport, year, month, flights FROM monthly
) AS monthly_flights_rows
UNION ALL
SELECT 'delay_rate' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false)) AS delayed, count(*) AS flights
  FROM flights WHERE YEAR = 2015 GROUP BY AIRLINE
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline, c.delayed, c.flights, c.delayed / c.flights AS delay_fraction
FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
) AS delay_rate_rows
UNION ALL
SELECT 'delay_counts' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
labelled AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline
  FROM flights f LEFT JOIN airline_current d ON d.IATA_CODE = f.AIRLINE
  WHERE COALESCE(f.DEPARTURE_DELAY > 0, f.ARRIVAL_DELAY > 0, false)
),
per_name AS (SELECT airline, count(*) AS delayed FROM labelled GROUP BY airline)
SELECT airline, delayed FROM per_name
) AS delay_counts_rows
UNION ALL
SELECT 'cancellations' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT ORIGIN_AIRPORT,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'A') AS carrier,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'B') AS weather,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'C') AS national_air_system,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'D') AS security
  FROM flights WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '') GROUP BY ORIGIN_AIRPORT
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport,
         carrier + weather + national_air_system + security AS cancelled,
         carrier, weather, national_air_system, security
  FROM counts c LEFT JOIN airport_current d ON d.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT * FROM report
) AS cancellations_rows
UNION ALL
SELECT 'delay_causes' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
sums AS (
  SELECT ORIGIN_AIRPORT,
       CAST(sum(AIR_SYSTEM_DELAY) AS BIGINT) AS air_system_delay,
       CAST(sum(SECURITY_DELAY) AS BIGINT) AS security_delay,
       CAST(sum(AIRLINE_DELAY) AS BIGINT) AS airline_delay,
       CAST(sum(LATE_AIRCRAFT_DELAY) AS BIGINT) AS late_aircraft_delay,
       CAST(sum(WEATHER_DELAY) AS BIGINT) AS weather_delay
  FROM flights GROUP BY ORIGIN_AIRPORT
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay
  FROM sums s LEFT JOIN airport_current d ON d.IATA_CODE = s.ORIGIN_AIRPORT
)
SELECT * FROM report
) AS delay_causes_rows
UNION ALL
SELECT 'unique_routes' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, count(*) AS unique_routes
  FROM (SELECT DISTINCT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM flights) r
  GROUP BY AIRLINE
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline, c.unique_routes
  FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
)
SELECT * FROM report
) AS unique_routes_rows
UNION ALL
SELECT 'year_choices' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT 1 AS position, 'ALL' AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER), CAST(v AS VARCHAR)
FROM (SELECT DISTINCT YEAR AS v FROM flights)
) AS year_choices_rows
UNION ALL
SELECT 'month_choices' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT 1 AS position, 'ALL' AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER), CAST(v AS VARCHAR)
FROM (SELECT DISTINCT MONTH AS v FROM flights)
) AS month_choices_rows
UNION ALL
SELECT 'airline_choices' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT 1 AS position, 'ALL' AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER), CAST(v AS VARCHAR)
FROM (SELECT DISTINCT AIRLINE AS v FROM airlines)
) AS airline_choices_rows
UNION ALL
SELECT 'airport_choices' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT 1 AS position, 'ALL' AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER), CAST(v AS VARCHAR)
FROM (SELECT DISTINCT AIRPORT AS v FROM airports)
) AS airport_choices_rows
UNION ALL
SELECT 'monthly_flights_filtered' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT, count(*) AS flights
  FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
),
monthly AS (
  SELECT CASE WHEN al.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE al.AIRLINE END AS airline, CASE WHEN ap.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE ap.AIRPORT END AS airport,
         c.YEAR AS year, c.MONTH AS month, c.flights
  FROM counts c
  LEFT JOIN airline_current al ON al.IATA_CODE = c.AIRLINE
  LEFT JOIN airport_current ap ON ap.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT airline, airport, year, month, flights FROM monthly
WHERE year = 2015 AND month = 3 AND airline = 'Harbor Aviation Co.'
ORDER BY year, month, airline, airport
) AS monthly_flights_filtered_rows
UNION ALL
SELECT 'monthly_flights_for_airline' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT, count(*) AS flights
  FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
),
monthly AS (
  SELECT CASE WHEN al.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE al.AIRLINE END AS airline, CASE WHEN ap.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE ap.AIRPORT END AS airport,
         c.YEAR AS year, c.MONTH AS month, c.flights
  FROM counts c
  LEFT JOIN airline_current al ON al.IATA_CODE = c.AIRLINE
  LEFT JOIN airport_current ap ON ap.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT airport, year, month, flights FROM monthly WHERE year = 2015
ORDER BY year, month, airline, airport
) AS monthly_flights_for_airline_rows
UNION ALL
SELECT 'monthly_flights_for_airport' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT, count(*) AS flights
  FROM flights GROUP BY YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT
),
monthly AS (
  SELECT CASE WHEN al.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE al.AIRLINE END AS airline, CASE WHEN ap.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE ap.AIRPORT END AS airport,
         c.YEAR AS year, c.MONTH AS month, c.flights
  FROM counts c
  LEFT JOIN airline_current al ON al.IATA_CODE = c.AIRLINE
  LEFT JOIN airport_current ap ON ap.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT airline, year, month, flights FROM monthly WHERE year = 2015
ORDER BY year, month, airline
) AS monthly_flights_for_airport_rows
UNION ALL
SELECT 'delay_rate_ranked' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, count(*) FILTER (WHERE COALESCE(DEPARTURE_DELAY > 0, ARRIVAL_DELAY > 0, false)) AS delayed, count(*) AS flights
  FROM flights WHERE YEAR = 2015 GROUP BY AIRLINE
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline, c.delayed, c.flights, c.delayed / c.flights AS delay_fraction
FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
ORDER BY delay_fraction
) AS delay_rate_ranked_rows
UNION ALL
SELECT 'delay_counts_for_airline' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
labelled AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline
  FROM flights f LEFT JOIN airline_current d ON d.IATA_CODE = f.AIRLINE
  WHERE COALESCE(f.DEPARTURE_DELAY > 0, f.ARRIVAL_DELAY > 0, false)
),
per_name AS (SELECT airline, count(*) AS delayed FROM labelled GROUP BY airline)
SELECT airline, delayed FROM per_name WHERE airline = 'Harbor Aviation Co.' ORDER BY delayed DESC
) AS delay_counts_for_airline_rows
UNION ALL
SELECT 'delay_counts_ranked' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
labelled AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline
  FROM flights f LEFT JOIN airline_current d ON d.IATA_CODE = f.AIRLINE
  WHERE COALESCE(f.DEPARTURE_DELAY > 0, f.ARRIVAL_DELAY > 0, false)
),
per_name AS (SELECT airline, count(*) AS delayed FROM labelled GROUP BY airline)
SELECT airline, delayed FROM per_name ORDER BY delayed DESC
) AS delay_counts_ranked_rows
UNION ALL
SELECT 'cancellations_for_airport' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT ORIGIN_AIRPORT,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'A') AS carrier,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'B') AS weather,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'C') AS national_air_system,
       count(*) FILTER (WHERE left(CANCELLATION_REASON, 1) = 'D') AS security
  FROM flights WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '') GROUP BY ORIGIN_AIRPORT
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport,
         carrier + weather + national_air_system + security AS cancelled,
         carrier, weather, national_air_system, security
  FROM counts c LEFT JOIN airport_current d ON d.IATA_CODE = c.ORIGIN_AIRPORT
)
SELECT * FROM report WHERE airport = 'Brightwater Air Terminal' ORDER BY airport
) AS cancellations_for_airport_rows
UNION ALL
SELECT 'delay_causes_for_airport' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
sums AS (
  SELECT ORIGIN_AIRPORT,
       CAST(sum(AIR_SYSTEM_DELAY) AS BIGINT) AS air_system_delay,
       CAST(sum(SECURITY_DELAY) AS BIGINT) AS security_delay,
       CAST(sum(AIRLINE_DELAY) AS BIGINT) AS airline_delay,
       CAST(sum(LATE_AIRCRAFT_DELAY) AS BIGINT) AS late_aircraft_delay,
       CAST(sum(WEATHER_DELAY) AS BIGINT) AS weather_delay
  FROM flights GROUP BY ORIGIN_AIRPORT
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay
  FROM sums s LEFT JOIN airport_current d ON d.IATA_CODE = s.ORIGIN_AIRPORT
)
SELECT * FROM report WHERE airport = 'Brightwater Air Terminal' ORDER BY airport
) AS delay_causes_for_airport_rows
UNION ALL
SELECT 'unique_routes_ranked' AS output, CAST(count(*) AS BIGINT) AS rows FROM (
WITH airline_current AS (
  -- current name per carrier code: the row stored last wins
  SELECT IATA_CODE, AIRLINE FROM (SELECT IATA_CODE, AIRLINE, row_number() OVER () AS stored FROM airlines)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
counts AS (
  SELECT AIRLINE, count(*) AS unique_routes
  FROM (SELECT DISTINCT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM flights) r
  GROUP BY AIRLINE
),
report AS (
  SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRLINE END AS airline, c.unique_routes
  FROM counts c LEFT JOIN airline_current d ON d.IATA_CODE = c.AIRLINE
)
SELECT * FROM report ORDER BY unique_routes DESC
) AS unique_routes_ranked_rows
