WITH lines AS (
  -- one trailing carriage return is dropped from every line
  SELECT file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM flight_files
),
headers AS (
  SELECT file_name, string_split(text, ',') AS names FROM lines WHERE line_no = 1
),
files AS (
  SELECT f.file_name, h.names,
         COALESCE(len(list_distinct(h.names)) = len(h.names)
                  AND list_has_all(h.names, ['YEAR', 'MONTH', 'DAY', 'DAY_OF_WEEK', 'AIRLINE', 'FLIGHT_NUMBER', 'TAIL_NUMBER', 'ORIGIN_AIRPORT', 'DESTINATION_AIRPORT', 'SCHEDULED_DEPARTURE', 'DEPARTURE_TIME', 'DEPARTURE_DELAY', 'DISTANCE', 'ARRIVAL_DELAY', 'DIVERTED', 'CANCELLED', 'CANCELLATION_REASON', 'AIR_SYSTEM_DELAY', 'SECURITY_DELAY', 'AIRLINE_DELAY', 'LATE_AIRCRAFT_DELAY', 'WEATHER_DELAY']), false) AS header_ok
  FROM (SELECT DISTINCT file_name FROM lines) f LEFT JOIN headers h USING (file_name)
),
records AS (
  SELECT l.file_name, l.line_no, f.header_ok, f.names,
         list_transform(string_split(l.text, ','),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN substring(x, 2, length(x) - 2) ELSE x END) AS fields
  FROM lines l JOIN files f USING (file_name)
  WHERE l.line_no <> 1 AND l.text <> ''
),
bound AS (
  SELECT file_name, line_no, header_ok, len(fields) = len(names) AS count_ok,
         fields[list_position(names, 'YEAR')] AS YEAR,
         fields[list_position(names, 'MONTH')] AS MONTH,
         fields[list_position(names, 'DAY')] AS DAY,
         fields[list_position(names, 'DAY_OF_WEEK')] AS DAY_OF_WEEK,
         fields[list_position(names, 'AIRLINE')] AS AIRLINE,
         fields[list_position(names, 'FLIGHT_NUMBER')] AS FLIGHT_NUMBER,
         fields[list_position(names, 'TAIL_NUMBER')] AS TAIL_NUMBER,
         fields[list_position(names, 'ORIGIN_AIRPORT')] AS ORIGIN_AIRPORT,
         fields[list_position(names, 'DESTINATION_AIRPORT')] AS DESTINATION_AIRPORT,
         fields[list_position(names, 'SCHEDULED_DEPARTURE')] AS SCHEDULED_DEPARTURE,
         fields[list_position(names, 'DEPARTURE_TIME')] AS DEPARTURE_TIME,
         fields[list_position(names, 'DEPARTURE_DELAY')] AS DEPARTURE_DELAY,
         fields[list_position(names, 'DISTANCE')] AS DISTANCE,
         fields[list_position(names, 'ARRIVAL_DELAY')] AS ARRIVAL_DELAY,
         fields[list_position(names, 'DIVERTED')] AS DIVERTED,
         fields[list_position(names, 'CANCELLED')] AS CANCELLED,
         fields[list_position(names, 'CANCELLATION_REASON')] AS CANCELLATION_REASON,
         fields[list_position(names, 'AIR_SYSTEM_DELAY')] AS AIR_SYSTEM_DELAY,
         fields[list_position(names, 'SECURITY_DELAY')] AS SECURITY_DELAY,
         fields[list_position(names, 'AIRLINE_DELAY')] AS AIRLINE_DELAY,
         fields[list_position(names, 'LATE_AIRCRAFT_DELAY')] AS LATE_AIRCRAFT_DELAY,
         fields[list_position(names, 'WEATHER_DELAY')] AS WEATHER_DELAY
  FROM records
),
judged AS (
  SELECT *,
         CASE WHEN NOT header_ok THEN 'header'
              WHEN NOT count_ok THEN 'fields'
              WHEN (YEAR <> '' AND NOT (regexp_full_match(YEAR, '-?[0-9]+') AND TRY_CAST(YEAR AS INTEGER) IS NOT NULL))
          OR (MONTH <> '' AND NOT (regexp_full_match(MONTH, '-?[0-9]+') AND TRY_CAST(MONTH AS INTEGER) IS NOT NULL))
          OR (DAY <> '' AND NOT (regexp_full_match(DAY, '-?[0-9]+') AND TRY_CAST(DAY AS INTEGER) IS NOT NULL))
          OR (DAY_OF_WEEK <> '' AND NOT (regexp_full_match(DAY_OF_WEEK, '-?[0-9]+') AND TRY_CAST(DAY_OF_WEEK AS INTEGER) IS NOT NULL))
          OR (FLIGHT_NUMBER <> '' AND NOT (regexp_full_match(FLIGHT_NUMBER, '-?[0-9]+') AND TRY_CAST(FLIGHT_NUMBER AS INTEGER) IS NOT NULL))
          OR (SCHEDULED_DEPARTURE <> '' AND NOT (regexp_full_match(SCHEDULED_DEPARTURE, '-?[0-9]+') AND TRY_CAST(SCHEDULED_DEPARTURE AS INTEGER) IS NOT NULL))
          OR (DEPARTURE_TIME <> '' AND NOT (regexp_full_match(DEPARTURE_TIME, '-?[0-9]+') AND TRY_CAST(DEPARTURE_TIME AS INTEGER) IS NOT NULL))
          OR (DEPARTURE_DELAY <> '' AND NOT (regexp_full_match(DEPARTURE_DELAY, '-?[0-9]+') AND TRY_CAST(DEPARTURE_DELAY AS INTEGER) IS NOT NULL))
          OR (DISTANCE <> '' AND NOT (regexp_full_match(DISTANCE, '-?[0-9]+') AND TRY_CAST(DISTANCE AS INTEGER) IS NOT NULL))
          OR (ARRIVAL_DELAY <> '' AND NOT (regexp_full_match(ARRIVAL_DELAY, '-?[0-9]+') AND TRY_CAST(ARRIVAL_DELAY AS INTEGER) IS NOT NULL))
          OR (DIVERTED <> '' AND NOT (regexp_full_match(DIVERTED, '-?[0-9]+') AND TRY_CAST(DIVERTED AS INTEGER) IS NOT NULL))
          OR (CANCELLED <> '' AND NOT (regexp_full_match(CANCELLED, '-?[0-9]+') AND TRY_CAST(CANCELLED AS INTEGER) IS NOT NULL))
          OR (AIR_SYSTEM_DELAY <> '' AND NOT (regexp_full_match(AIR_SYSTEM_DELAY, '-?[0-9]+') AND TRY_CAST(AIR_SYSTEM_DELAY AS INTEGER) IS NOT NULL))
          OR (SECURITY_DELAY <> '' AND NOT (regexp_full_match(SECURITY_DELAY, '-?[0-9]+') AND TRY_CAST(SECURITY_DELAY AS INTEGER) IS NOT NULL))
          OR (AIRLINE_DELAY <> '' AND NOT (regexp_full_match(AIRLINE_DELAY, '-?[0-9]+') AND TRY_CAST(AIRLINE_DELAY AS INTEGER) IS NOT NULL))
          OR (LATE_AIRCRAFT_DELAY <> '' AND NOT (regexp_full_match(LATE_AIRCRAFT_DELAY, '-?[0-9]+') AND TRY_CAST(LATE_AIRCRAFT_DELAY AS INTEGER) IS NOT NULL))
          OR (WEATHER_DELAY <> '' AND NOT (regexp_full_match(WEATHER_DELAY, '-?[0-9]+') AND TRY_CAST(WEATHER_DELAY AS INTEGER) IS NOT NULL))
              THEN 'number'
              ELSE 'accepted' END AS outcome
  FROM bound
)
SELECT f.file_name,
       (SELECT count(*) FROM lines l WHERE l.file_name = f.file_name) AS lines,
       f.header_ok,
       COALESCE(j.records, 0) AS records, COALESCE(j.accepted, 0) AS accepted,
       COALESCE(j.rejected, 0) AS rejected
FROM files f
LEFT JOIN (SELECT file_name, count(*) AS records,
                  count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
                  count(*) FILTER (WHERE outcome <> 'accepted') AS rejected
           FROM judged GROUP BY file_name) j USING (file_name)
