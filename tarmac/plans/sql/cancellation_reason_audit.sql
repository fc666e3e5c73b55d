SELECT CANCELLATION_REASON AS reason, count(*) AS rows,
  CASE WHEN CANCELLATION_REASON IS NULL OR CANCELLATION_REASON = '' THEN NULL
       WHEN left(CANCELLATION_REASON, 1) = 'A' THEN 'carrier'
       WHEN left(CANCELLATION_REASON, 1) = 'B' THEN 'weather'
       WHEN left(CANCELLATION_REASON, 1) = 'C' THEN 'national_air_system'
       WHEN left(CANCELLATION_REASON, 1) = 'D' THEN 'security'
       ELSE 'error' END AS dashboard_class,
  COALESCE(CANCELLATION_REASON <> '', false) AS warehouse_total,
  CASE CANCELLATION_REASON WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather'
       WHEN 'C' THEN 'national_air_system' WHEN 'D' THEN 'security' END AS warehouse_class
FROM flights GROUP BY CANCELLATION_REASON
