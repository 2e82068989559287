WITH hpivot AS (SELECT tid, max(correct_val) FILTER (WHERE attribute = 'provider_number') AS provider_number, max(correct_val) FILTER (WHERE attribute = 'hospital_name') AS hospital_name, max(correct_val) FILTER (WHERE attribute = 'address1') AS address1, max(correct_val) FILTER (WHERE attribute = 'address2') AS address2, max(correct_val) FILTER (WHERE attribute = 'address3') AS address3, max(correct_val) FILTER (WHERE attribute = 'city') AS city, max(correct_val) FILTER (WHERE attribute = 'state') AS state, max(correct_val) FILTER (WHERE attribute = 'zip_code') AS zip_code, max(correct_val) FILTER (WHERE attribute = 'county_name') AS county_name, max(correct_val) FILTER (WHERE attribute = 'phone_number') AS phone_number, max(correct_val) FILTER (WHERE attribute = 'hospital_type') AS hospital_type, max(correct_val) FILTER (WHERE attribute = 'hospital_owner') AS hospital_owner, max(correct_val) FILTER (WHERE attribute = 'emergency_service') AS emergency_service, max(correct_val) FILTER (WHERE attribute = 'condition') AS condition, max(correct_val) FILTER (WHERE attribute = 'measure_code') AS measure_code, max(correct_val) FILTER (WHERE attribute = 'measure_name') AS measure_name, max(correct_val) FILTER (WHERE attribute = 'score') AS score, max(correct_val) FILTER (WHERE attribute = 'sample') AS sample, max(correct_val) FILTER (WHERE attribute = 'stateavg') AS stateavg FROM hospital_quality_truth GROUP BY tid)
SELECT * FROM hpivot
