WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
zstat_zr AS (
  SELECT indicator, gender, race_ethnicity, year, avg(value) AS m, stddev_samp(value) AS sd
  FROM raw WHERE indicator IS NOT NULL AND gender IS NOT NULL AND race_ethnicity IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL GROUP BY indicator, gender, race_ethnicity, year
),
zr AS (
  SELECT raw.*, (value - s.m) / nullif(s.sd, 0) AS z
  FROM raw LEFT JOIN zstat_zr s ON raw.indicator = s.indicator AND raw.gender = s.gender AND raw.race_ethnicity = s.race_ethnicity AND raw.year = s.year
)
SELECT * FROM zr
