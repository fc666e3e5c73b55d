SELECT ORIGIN_AIRPORT, CANCELLATION_REASON,
       CASE left(CANCELLATION_REASON, 1) WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather'
            WHEN 'C' THEN 'national_air_system' WHEN 'D' THEN 'security' END AS reason_class
FROM flights WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '')
