SELECT AIRLINE AS airline, count(*) AS unique_routes
FROM (SELECT DISTINCT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM flights) r
GROUP BY AIRLINE
