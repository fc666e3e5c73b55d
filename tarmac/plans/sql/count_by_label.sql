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
