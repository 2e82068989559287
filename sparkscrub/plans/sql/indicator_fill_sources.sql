WITH raw AS (
  SELECT indicator_category, indicator, gender, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_rows
),
grp AS (
  SELECT indicator_category, indicator, gender, place, median(value) AS fill, count(value) AS nn, count(*) - count(value) AS nnull
  FROM raw WHERE indicator_category IS NOT NULL AND indicator IS NOT NULL AND gender IS NOT NULL AND place IS NOT NULL GROUP BY indicator_category, indicator, gender, place
),
pool AS (
  SELECT coalesce(raw.value, g.fill) AS v
  FROM raw JOIN grp g ON raw.indicator_category = g.indicator_category AND raw.indicator = g.indicator AND raw.gender = g.gender AND raw.place = g.place
  WHERE g.nnull > 0 AND g.nn > 0
),
pool_stat AS (SELECT median(v) AS p FROM pool),
keyed AS (
  SELECT raw.indicator_category, raw.indicator, raw.gender, raw.place, raw.value AS v, g.fill
  FROM raw LEFT JOIN grp g ON raw.indicator_category = g.indicator_category AND raw.indicator = g.indicator AND raw.gender = g.gender AND raw.place = g.place
)
SELECT indicator_category, indicator, gender, place,
  count(*) AS rows,
  count(*) - count(v) AS missing,
  CASE WHEN max(fill) IS NOT NULL THEN 'group' WHEN max(pool_stat.p) IS NOT NULL THEN 'pooled' ELSE 'unfilled' END AS fill_source,
  coalesce(max(fill), max(pool_stat.p)) AS fill_value
FROM keyed CROSS JOIN pool_stat
GROUP BY indicator_category, indicator, gender, place
HAVING count(*) - count(v) > 0
