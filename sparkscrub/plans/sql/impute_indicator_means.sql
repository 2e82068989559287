WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
grp AS (
  SELECT indicator_category, indicator, gender, place, avg(value) AS fill, count(value) AS nn, count(*) - count(value) AS nnull
  FROM raw WHERE indicator_category IS NOT NULL AND indicator IS NOT NULL AND gender IS NOT NULL AND place IS NOT NULL GROUP BY indicator_category, indicator, gender, place
),
pool AS (
  SELECT coalesce(raw.value, g.fill) AS v
  FROM raw JOIN grp g ON raw.indicator_category = g.indicator_category AND raw.indicator = g.indicator AND raw.gender = g.gender AND raw.place = g.place
  WHERE g.nnull > 0 AND g.nn > 0
),
pool_stat AS (SELECT avg(v) AS p FROM pool),
imputed AS (
  SELECT raw.indicator_category, raw.indicator, raw.year, raw.gender, raw.race_ethnicity, raw.place, coalesce(raw.value, g.fill, pool_stat.p) AS value, raw.source, raw.methods, raw.reported_at
  FROM raw LEFT JOIN grp g ON raw.indicator_category = g.indicator_category AND raw.indicator = g.indicator AND raw.gender = g.gender AND raw.place = g.place CROSS JOIN pool_stat
)
SELECT * FROM imputed
