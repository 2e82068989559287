WITH fpivot AS (SELECT tid AS flight, max(correct_val) FILTER (WHERE attribute = 'scheduled_dept') AS scheduled_dept, max(correct_val) FILTER (WHERE attribute = 'actual_dept') AS actual_dept, max(correct_val) FILTER (WHERE attribute = 'dept_gate') AS dept_gate, max(correct_val) FILTER (WHERE attribute = 'scheduled_arrival') AS scheduled_arrival, max(correct_val) FILTER (WHERE attribute = 'actual_arrival') AS actual_arrival, max(correct_val) FILTER (WHERE attribute = 'arrival_gate') AS arrival_gate FROM flight_truth GROUP BY tid)
SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM fpivot t WHERE t.flight IS NOT DISTINCT FROM r.flight AND t.scheduled_dept IS NOT DISTINCT FROM r.scheduled_dept AND t.actual_dept IS NOT DISTINCT FROM r.actual_dept AND t.dept_gate IS NOT DISTINCT FROM r.dept_gate AND t.scheduled_arrival IS NOT DISTINCT FROM r.scheduled_arrival AND t.actual_arrival IS NOT DISTINCT FROM r.actual_arrival AND t.arrival_gate IS NOT DISTINCT FROM r.arrival_gate) THEN '1' END AS correct_flg
FROM flight_reports r
