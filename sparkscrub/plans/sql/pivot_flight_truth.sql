WITH fpivot AS (SELECT tid AS flight, max(correct_val) FILTER (WHERE attribute = 'scheduled_dept') AS scheduled_dept, max(correct_val) FILTER (WHERE attribute = 'actual_dept') AS actual_dept, max(correct_val) FILTER (WHERE attribute = 'dept_gate') AS dept_gate, max(correct_val) FILTER (WHERE attribute = 'scheduled_arrival') AS scheduled_arrival, max(correct_val) FILTER (WHERE attribute = 'actual_arrival') AS actual_arrival, max(correct_val) FILTER (WHERE attribute = 'arrival_gate') AS arrival_gate FROM flight_truth GROUP BY tid)
SELECT * FROM fpivot
