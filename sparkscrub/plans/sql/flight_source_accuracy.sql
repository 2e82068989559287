WITH fpivot AS (SELECT tid AS flight, max(correct_val) FILTER (WHERE attribute = 'scheduled_dept') AS scheduled_dept, max(correct_val) FILTER (WHERE attribute = 'actual_dept') AS actual_dept, max(correct_val) FILTER (WHERE attribute = 'dept_gate') AS dept_gate, max(correct_val) FILTER (WHERE attribute = 'scheduled_arrival') AS scheduled_arrival, max(correct_val) FILTER (WHERE attribute = 'actual_arrival') AS actual_arrival, max(correct_val) FILTER (WHERE attribute = 'arrival_gate') AS arrival_gate FROM flight_truth GROUP BY tid),
cells AS (
  SELECT src, flight, 'scheduled_dept' AS attribute, scheduled_dept AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'actual_dept' AS attribute, actual_dept AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'dept_gate' AS attribute, dept_gate AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'scheduled_arrival' AS attribute, scheduled_arrival AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'actual_arrival' AS attribute, actual_arrival AS value FROM flight_reports
  UNION ALL SELECT src, flight, 'arrival_gate' AS attribute, arrival_gate AS value FROM flight_reports
),
tcells AS (
  SELECT flight, 'scheduled_dept' AS attribute, scheduled_dept AS truth FROM fpivot
  UNION ALL SELECT flight, 'actual_dept' AS attribute, actual_dept AS truth FROM fpivot
  UNION ALL SELECT flight, 'dept_gate' AS attribute, dept_gate AS truth FROM fpivot
  UNION ALL SELECT flight, 'scheduled_arrival' AS attribute, scheduled_arrival AS truth FROM fpivot
  UNION ALL SELECT flight, 'actual_arrival' AS attribute, actual_arrival AS truth FROM fpivot
  UNION ALL SELECT flight, 'arrival_gate' AS attribute, arrival_gate AS truth FROM fpivot
)
SELECT c.src, count(*) AS cells, count(*) FILTER (WHERE c.value = t.truth) AS correct,
       CAST(count(*) FILTER (WHERE c.value = t.truth) AS DOUBLE) / count(*) AS accuracy
FROM cells c JOIN tcells t ON c.flight = t.flight AND c.attribute = t.attribute
WHERE c.value IS NOT NULL AND t.truth IS NOT NULL
GROUP BY c.src
