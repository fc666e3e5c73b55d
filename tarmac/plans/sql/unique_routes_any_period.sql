WITH flown AS (
    SELECT DISTINCT AIRLINE, {'y': YEAR, 'm': MONTH} AS ym, {'o': ORIGIN_AIRPORT, 'd': DESTINATION_AIRPORT} AS route FROM flights
), months AS (SELECT DISTINCT ym FROM flown)
SELECT AIRLINE AS airline, a.ym.y AS first_year, a.ym.m AS first_month, b.ym.y AS last_year, b.ym.m AS last_month,
       count(DISTINCT route) AS unique_routes
FROM months a JOIN months b ON a.ym <= b.ym JOIN flown ON flown.ym BETWEEN a.ym AND b.ym
GROUP BY ALL
