WITH lags AS (
  SELECT SOURCE_FILE,
         CAST(datediff('day', make_date(YEAR, MONTH, DAY), CAST(timezone('UTC', LOADED_AT) AS DATE)) AS INTEGER) AS lag
  FROM flights
)
SELECT SOURCE_FILE AS source_file, count(*) AS records, count(*) FILTER (WHERE lag > 20) AS late_records,
       max(lag) AS max_lag_days
FROM lags GROUP BY SOURCE_FILE
