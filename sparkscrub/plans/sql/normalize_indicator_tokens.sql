WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
stops AS (SELECT list(word) AS words FROM stop_words),
tok AS MATERIALIZED (SELECT row_number() OVER () AS rid, place, indicator, list_filter(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(replace(lower(source), '{html}', ''), '<[^>\n]*>', '', 'g'), 'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[0-9]+', '', 'g'), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3 AND NOT list_contains(stops.words, t)) AS tokens FROM raw CROSS JOIN stops),
stem AS (SELECT DISTINCT token, form FROM word_forms WHERE kind = 'stem'),
lemma AS (SELECT DISTINCT token, form FROM word_forms WHERE kind = 'lemma'),
pos AS (SELECT rid, unnest(tokens) AS t, unnest(generate_series(1, len(tokens))) AS i FROM tok),
mapped AS (
  SELECT pos.rid, pos.i, coalesce(l.form, coalesce(s.form, pos.t)) AS t
  FROM pos LEFT JOIN stem s ON s.token = pos.t LEFT JOIN lemma l ON l.token = coalesce(s.form, pos.t)
),
back AS (SELECT rid, list(t ORDER BY i) AS tokens FROM mapped GROUP BY rid)
SELECT tok.place, tok.indicator,
       CASE WHEN tok.tokens IS NULL THEN NULL WHEN len(tok.tokens) = 0 THEN []::VARCHAR[] ELSE back.tokens END AS tokens
FROM tok LEFT JOIN back USING (rid)
