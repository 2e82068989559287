WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
stops AS (SELECT list(word) AS words FROM stop_words),
texted AS (
  SELECT indicator_category, indicator,
         year, gender, race_ethnicity, place, value,
         array_to_string(list_filter(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(replace(lower(source), '{html}', ''), '<[^>\n]*>', '', 'g'), 'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[0-9]+', '', 'g'), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3 AND NOT list_contains(stops.words, t)), ' ') AS source, array_to_string(list_filter(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(replace(lower(methods), '{html}', ''), '<[^>\n]*>', '', 'g'), 'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[0-9]+', '', 'g'), '[\p{L}\p{N}_]+'), lambda t: length(t) >= 3 AND NOT list_contains(stops.words, t)), ' ') AS methods
  FROM raw CROSS JOIN stops
),
labelled AS (
  SELECT indicator_category,
         CASE WHEN ends_with(indicator, '.') THEN left(indicator, length(indicator) - 1) ELSE indicator END AS indicator,
         year, gender, race_ethnicity, place, value, source, methods
  FROM texted
),
grp AS (
  SELECT indicator_category, indicator, gender, place, median(value) AS fill, count(value) AS nn, count(*) - count(value) AS nnull
  FROM labelled WHERE indicator_category IS NOT NULL AND indicator IS NOT NULL AND gender IS NOT NULL AND place IS NOT NULL GROUP BY indicator_category, indicator, gender, place
),
pool AS (
  SELECT coalesce(labelled.value, g.fill) AS v
  FROM labelled JOIN grp g ON labelled.indicator_category = g.indicator_category AND labelled.indicator = g.indicator AND labelled.gender = g.gender AND labelled.place = g.place
  WHERE g.nnull > 0 AND g.nn > 0
),
pool_stat AS (SELECT median(v) AS p FROM pool),
imputed AS (
  SELECT labelled.indicator_category, labelled.indicator, labelled.year, labelled.gender, labelled.race_ethnicity, labelled.place, coalesce(labelled.value, g.fill, pool_stat.p) AS value, labelled.source, labelled.methods
  FROM labelled LEFT JOIN grp g ON labelled.indicator_category = g.indicator_category AND labelled.indicator = g.indicator AND labelled.gender = g.gender AND labelled.place = g.place CROSS JOIN pool_stat
),
c1 AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods, count(*) OVER (PARTITION BY indicator_category, indicator, year, gender, race_ethnicity, place, value) AS ckv FROM imputed
),
c2 AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods, count(*) OVER (PARTITION BY indicator_category, indicator, year, gender, race_ethnicity, place) AS ck FROM c1 WHERE ckv = 1
),
conf AS (SELECT * FROM c2 WHERE ck > 1),
conf_stat AS (SELECT avg(value) AS m, stddev_pop(value) AS s FROM conf),
averaged AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, avg(value) AS value
  FROM conf CROSS JOIN conf_stat
  WHERE indicator_category IS NOT NULL AND indicator IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL AND race_ethnicity IS NOT NULL AND place IS NOT NULL AND abs((value - conf_stat.m) / nullif(conf_stat.s, 0)) < 1
  GROUP BY indicator_category, indicator, year, gender, race_ethnicity, place
),
resolved AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods FROM c2
  WHERE NOT EXISTS (SELECT 1 FROM averaged a WHERE a.indicator_category IS NOT DISTINCT FROM c2.indicator_category AND a.indicator IS NOT DISTINCT FROM c2.indicator AND a.year IS NOT DISTINCT FROM c2.year AND a.gender IS NOT DISTINCT FROM c2.gender AND a.race_ethnicity IS NOT DISTINCT FROM c2.race_ethnicity AND a.place IS NOT DISTINCT FROM c2.place)
  UNION ALL
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, NULL AS source, NULL AS methods FROM averaged
),
cleaned AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods FROM resolved
  WHERE year IN ('2012', '2013', '2014')
    AND gender IS DISTINCT FROM 'Both' AND race_ethnicity IS DISTINCT FROM 'All'
),
ids AS (
  SELECT *, dense_rank() OVER (ORDER BY key_text DESC) :: INTEGER AS category_id FROM (
    SELECT DISTINCT indicator, gender, race_ethnicity, year,
           coalesce(indicator, 'nan') || coalesce(gender, 'nan') || coalesce(race_ethnicity, 'nan') || coalesce(year, 'nan') AS key_text
    FROM cleaned
  )
)
SELECT * FROM ids
