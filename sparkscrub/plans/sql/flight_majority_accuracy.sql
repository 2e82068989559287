WITH cells AS (
  SELECT src, flight, 'scheduled_dept' AS attribute, scheduled_dept AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'actual_dept' AS attribute, actual_dept AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'dept_gate' AS attribute, dept_gate AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'scheduled_arrival' AS attribute, scheduled_arrival AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'actual_arrival' AS attribute, actual_arrival AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'arrival_gate' AS attribute, arrival_gate AS value FROM flight_reports
),
votes AS (
  SELECT flight, attribute, value, count(*) AS support, count(DISTINCT src) AS sources
  FROM cells WHERE value IS NOT NULL GROUP BY flight, attribute, value
),
majority AS (
  SELECT flight, attribute, value, support, sources FROM (
    SELECT *, row_number() OVER (PARTITION BY flight, attribute ORDER BY support DESC, value ASC) AS rn FROM votes
  ) WHERE rn = 1
),
truth AS (SELECT DISTINCT tid AS flight, attribute, correct_val FROM flight_truth WHERE correct_val IS NOT NULL)
SELECT t.attribute, count(*) AS truth_cells, count(m.value) AS proposed,
       count(*) FILTER (WHERE m.value = t.correct_val) AS matched,
       CAST(count(*) FILTER (WHERE m.value = t.correct_val) AS DOUBLE) / nullif(count(m.value), 0) AS accuracy
FROM truth t LEFT JOIN majority m ON m.flight = t.flight AND m.attribute = t.attribute
GROUP BY t.attribute
