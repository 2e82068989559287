WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
)
SELECT indicator_category, indicator, year, gender, race_ethnicity, place, count(*) AS n_rows, count(DISTINCT value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM raw GROUP BY indicator_category, indicator, year, gender, race_ethnicity, place HAVING count(DISTINCT value) >= 2
