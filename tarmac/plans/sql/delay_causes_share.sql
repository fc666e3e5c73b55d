WITH airport_current AS (
  -- current name per airport code: the row stored last wins
  SELECT IATA_CODE, AIRPORT FROM (SELECT IATA_CODE, AIRPORT, row_number() OVER () AS stored FROM airports)
  QUALIFY row_number() OVER (PARTITION BY IATA_CODE ORDER BY stored DESC) = 1
),
sums AS (
  SELECT ORIGIN_AIRPORT,
         sum(AIR_SYSTEM_DELAY) AS a, sum(SECURITY_DELAY) AS s, sum(AIRLINE_DELAY) AS l,
         sum(LATE_AIRCRAFT_DELAY) AS c, sum(WEATHER_DELAY) AS w
  FROM flights GROUP BY ORIGIN_AIRPORT
),
totals AS (
  SELECT *, CASE WHEN a IS NULL AND s IS NULL AND l IS NULL AND c IS NULL AND w IS NULL THEN NULL
                 ELSE CAST(COALESCE(a, 0) + COALESCE(s, 0) + COALESCE(l, 0) + COALESCE(c, 0) + COALESCE(w, 0) AS BIGINT)
            END AS total_minutes
  FROM sums
)
SELECT CASE WHEN d.IATA_CODE IS NULL THEN 'Invalid IATA Code' ELSE d.AIRPORT END AS airport,
       t.total_minutes,
       CASE WHEN t.total_minutes <> 0 THEN COALESCE(t.a, 0) / t.total_minutes END AS air_system_share,
       CASE WHEN t.total_minutes <> 0 THEN COALESCE(t.s, 0) / t.total_minutes END AS security_share,
       CASE WHEN t.total_minutes <> 0 THEN COALESCE(t.l, 0) / t.total_minutes END AS airline_share,
       CASE WHEN t.total_minutes <> 0 THEN COALESCE(t.c, 0) / t.total_minutes END AS late_aircraft_share,
       CASE WHEN t.total_minutes <> 0 THEN COALESCE(t.w, 0) / t.total_minutes END AS weather_share
FROM totals t LEFT JOIN airport_current d ON d.IATA_CODE = t.ORIGIN_AIRPORT
