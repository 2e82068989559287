WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
c1 AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods, reported_at, count(*) OVER (PARTITION BY indicator_category, indicator, year, gender, race_ethnicity, place, value) AS ckv FROM raw
),
c2 AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods, reported_at, count(*) OVER (PARTITION BY indicator_category, indicator, year, gender, race_ethnicity, place) AS ck FROM c1 WHERE ckv = 1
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
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, source, methods, reported_at FROM c2
  WHERE NOT EXISTS (SELECT 1 FROM averaged a WHERE a.indicator_category IS NOT DISTINCT FROM c2.indicator_category AND a.indicator IS NOT DISTINCT FROM c2.indicator AND a.year IS NOT DISTINCT FROM c2.year AND a.gender IS NOT DISTINCT FROM c2.gender AND a.race_ethnicity IS NOT DISTINCT FROM c2.race_ethnicity AND a.place IS NOT DISTINCT FROM c2.place)
  UNION ALL
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, value, NULL AS source, NULL AS methods, NULL AS reported_at FROM averaged
)
SELECT * FROM resolved
