SELECT role, code, count(*) AS flights FROM (
  SELECT 'airline' AS role, AIRLINE AS code FROM flights
  WHERE AIRLINE IS NOT NULL AND AIRLINE NOT IN (SELECT IATA_CODE FROM airlines)
  UNION ALL
  SELECT 'origin', ORIGIN_AIRPORT FROM flights
  WHERE ORIGIN_AIRPORT IS NOT NULL AND ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE FROM airports)
  UNION ALL
  SELECT 'destination', DESTINATION_AIRPORT FROM flights
  WHERE DESTINATION_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE FROM airports)
) u GROUP BY role, code
