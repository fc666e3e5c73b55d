SELECT CASE WHEN DEPARTURE_DELAY > 0 THEN 1 ELSE 0 END AS departed_late,
       CASE WHEN CANCELLATION_REASON = 'A' THEN 1 ELSE 0 END AS carrier_reason,
       CASE WHEN CANCELLATION_REASON <> '' THEN 1 ELSE 0 END AS any_reason
FROM flights
