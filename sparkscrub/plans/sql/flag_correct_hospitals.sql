WITH hpivot AS (SELECT tid, max(correct_val) FILTER (WHERE attribute = 'provider_number') AS provider_number, max(correct_val) FILTER (WHERE attribute = 'hospital_name') AS hospital_name, max(correct_val) FILTER (WHERE attribute = 'address1') AS address1, max(correct_val) FILTER (WHERE attribute = 'address2') AS address2, max(correct_val) FILTER (WHERE attribute = 'address3') AS address3, max(correct_val) FILTER (WHERE attribute = 'city') AS city, max(correct_val) FILTER (WHERE attribute = 'state') AS state, max(correct_val) FILTER (WHERE attribute = 'zip_code') AS zip_code, max(correct_val) FILTER (WHERE attribute = 'county_name') AS county_name, max(correct_val) FILTER (WHERE attribute = 'phone_number') AS phone_number, max(correct_val) FILTER (WHERE attribute = 'hospital_type') AS hospital_type, max(correct_val) FILTER (WHERE attribute = 'hospital_owner') AS hospital_owner, max(correct_val) FILTER (WHERE attribute = 'emergency_service') AS emergency_service, max(correct_val) FILTER (WHERE attribute = 'condition') AS condition, max(correct_val) FILTER (WHERE attribute = 'measure_code') AS measure_code, max(correct_val) FILTER (WHERE attribute = 'measure_name') AS measure_name, max(correct_val) FILTER (WHERE attribute = 'score') AS score, max(correct_val) FILTER (WHERE attribute = 'sample') AS sample, max(correct_val) FILTER (WHERE attribute = 'stateavg') AS stateavg FROM hospital_quality_truth GROUP BY tid)
SELECT d.*, CASE WHEN EXISTS (SELECT 1 FROM hpivot t WHERE t.provider_number IS NOT DISTINCT FROM d.provider_number AND t.hospital_name IS NOT DISTINCT FROM d.hospital_name AND t.address1 IS NOT DISTINCT FROM d.address1 AND t.address2 IS NOT DISTINCT FROM d.address2 AND t.address3 IS NOT DISTINCT FROM d.address3 AND t.city IS NOT DISTINCT FROM d.city AND t.state IS NOT DISTINCT FROM d.state AND t.zip_code IS NOT DISTINCT FROM d.zip_code AND t.county_name IS NOT DISTINCT FROM d.county_name AND t.phone_number IS NOT DISTINCT FROM d.phone_number AND t.hospital_type IS NOT DISTINCT FROM d.hospital_type AND t.hospital_owner IS NOT DISTINCT FROM d.hospital_owner AND t.emergency_service IS NOT DISTINCT FROM d.emergency_service AND t.condition IS NOT DISTINCT FROM d.condition AND t.measure_code IS NOT DISTINCT FROM d.measure_code AND t.measure_name IS NOT DISTINCT FROM d.measure_name AND t.score IS NOT DISTINCT FROM d.score AND t.sample IS NOT DISTINCT FROM d.sample AND t.stateavg IS NOT DISTINCT FROM d.stateavg) THEN '1' END AS correct_flg
FROM hospital_quality_dirty d
