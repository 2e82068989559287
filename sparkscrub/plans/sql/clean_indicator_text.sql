WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
stops AS (SELECT list(word) AS words FROM stop_words)
SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, array_to_string(list_filter(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(replace(lower(source), '{html}', ''), '<[^>\n]*>', '', 'g'), 'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[0-9]+', '', 'g'), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3 AND NOT list_contains(stops.words, t)), ' ') AS source, array_to_string(list_filter(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(replace(lower(methods), '{html}', ''), '<[^>\n]*>', '', 'g'), 'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[0-9]+', '', 'g'), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3 AND NOT list_contains(stops.words, t)), ' ') AS methods
FROM raw CROSS JOIN stops
