WITH raw AS (
  SELECT indicator_category, indicator, year, gender, race_ethnicity, place, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, methods, reported_at
  FROM indicator_rows
),
st AS (SELECT avg(value) AS m, stddev_pop(value) AS sd FROM raw)
SELECT raw.*, (value - st.m) / nullif(st.sd, 0) AS z FROM raw CROSS JOIN st
