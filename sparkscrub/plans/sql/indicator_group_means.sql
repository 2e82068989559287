WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
)
SELECT indicator_category, indicator, gender, place, avg(value) AS mean_value, count(value) AS n_values FROM raw WHERE indicator_category IS NOT NULL AND indicator IS NOT NULL AND gender IS NOT NULL AND place IS NOT NULL GROUP BY indicator_category, indicator, gender, place
