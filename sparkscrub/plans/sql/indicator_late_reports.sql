WITH r AS (
  SELECT year, year(reported_at) - TRY_CAST(string_split(year, '-')[-1] AS INTEGER) - 1 AS late_by
  FROM indicator_rows
)
SELECT year,
       count(*) AS reports,
       count(*) FILTER (WHERE late_by > 0) AS late_reports,
       max(late_by) FILTER (WHERE late_by > 0) AS max_years_late,
       (count(*) FILTER (WHERE late_by > 0))::DOUBLE / count(*) AS late_share
FROM r
WHERE late_by IS NOT NULL
GROUP BY year
