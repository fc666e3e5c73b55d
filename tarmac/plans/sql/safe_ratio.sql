SELECT ORIGIN_AIRPORT, count(*) FILTER (WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> '')) AS cancelled, count(*) AS flights,
       (count(*) FILTER (WHERE (CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON <> ''))) / count(*) AS cancel_fraction
FROM flights GROUP BY ORIGIN_AIRPORT
