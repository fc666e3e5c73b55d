WITH listed AS (
    SELECT DISTINCT 'airlines' AS dimension, IATA_CODE AS code FROM airlines
    UNION SELECT DISTINCT 'airports', IATA_CODE FROM airports
), used AS (
    SELECT 'airlines' AS dimension, AIRLINE AS code FROM flights
    UNION SELECT 'airports', ORIGIN_AIRPORT FROM flights
    UNION SELECT 'airports', DESTINATION_AIRPORT FROM flights
), unlisted AS (
    SELECT dimension, code, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS p
    FROM used WHERE code IS NOT NULL AND (dimension, code) NOT IN (SELECT (dimension, code) FROM listed)
), choices AS (
    SELECT dimension, code,
           translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS p FROM listed
), pairs AS (
    SELECT u.dimension, u.code, c.code AS candidate, CAST(levenshtein(u.p, c.p) AS INT) AS distance
    FROM unlisted u JOIN choices c ON c.dimension = u.dimension AND levenshtein(u.p, c.p) < greatest(length(u.p), length(c.p))
)
SELECT u.dimension, u.code, candidate, distance
FROM unlisted u LEFT JOIN (SELECT * FROM pairs QUALIFY rank() OVER (PARTITION BY dimension, code ORDER BY distance) = 1) p
    ON p.dimension = u.dimension AND p.code = u.code
