WITH legs AS (
    SELECT ORIGIN_AIRPORT AS o, DESTINATION_AIRPORT AS d, CAST(min(DISTANCE) AS BIGINT) AS m
    FROM flights WHERE ORIGIN_AIRPORT <> DESTINATION_AIRPORT GROUP BY ALL
), journeys AS (
    SELECT o, d, {'distance': m, 'legs': 1, 'stops': CAST([] AS VARCHAR[])} AS way FROM legs
    UNION ALL
    SELECT a.o, b.d, {'distance': a.m + b.m, 'legs': 2, 'stops': [a.d]} FROM legs a JOIN legs b ON a.d = b.o
    UNION ALL
    SELECT a.o, c.d, {'distance': a.m + b.m + c.m, 'legs': 3, 'stops': [a.d, b.d]}
    FROM legs a JOIN legs b ON a.d = b.o JOIN legs c ON b.d = c.o
), best AS (SELECT o, d, min(way) AS way FROM journeys WHERE o <> d GROUP BY ALL)
SELECT o AS origin_airport, d AS destination_airport, way.distance AS distance, way.legs AS legs, way.stops AS stops
FROM best
