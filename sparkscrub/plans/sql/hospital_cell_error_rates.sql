WITH hpivot AS (SELECT tid, max(correct_val) FILTER (WHERE attribute = 'provider_number') AS provider_number, max(correct_val) FILTER (WHERE attribute = 'hospital_name') AS hospital_name, max(correct_val) FILTER (WHERE attribute = 'address1') AS address1, max(correct_val) FILTER (WHERE attribute = 'address2') AS address2, max(correct_val) FILTER (WHERE attribute = 'address3') AS address3, max(correct_val) FILTER (WHERE attribute = 'city') AS city, max(correct_val) FILTER (WHERE attribute = 'state') AS state, max(correct_val) FILTER (WHERE attribute = 'zip_code') AS zip_code, max(correct_val) FILTER (WHERE attribute = 'county_name') AS county_name, max(correct_val) FILTER (WHERE attribute = 'phone_number') AS phone_number, max(correct_val) FILTER (WHERE attribute = 'hospital_type') AS hospital_type, max(correct_val) FILTER (WHERE attribute = 'hospital_owner') AS hospital_owner, max(correct_val) FILTER (WHERE attribute = 'emergency_service') AS emergency_service, max(correct_val) FILTER (WHERE attribute = 'condition') AS condition, max(correct_val) FILTER (WHERE attribute = 'measure_code') AS measure_code, max(correct_val) FILTER (WHERE attribute = 'measure_name') AS measure_name, max(correct_val) FILTER (WHERE attribute = 'score') AS score, max(correct_val) FILTER (WHERE attribute = 'sample') AS sample, max(correct_val) FILTER (WHERE attribute = 'stateavg') AS stateavg FROM hospital_quality_truth GROUP BY tid),
j AS (SELECT d.*, t.provider_number AS t_provider_number, t.hospital_name AS t_hospital_name, t.address1 AS t_address1, t.address2 AS t_address2, t.address3 AS t_address3, t.city AS t_city, t.state AS t_state, t.zip_code AS t_zip_code, t.county_name AS t_county_name, t.phone_number AS t_phone_number, t.hospital_type AS t_hospital_type, t.hospital_owner AS t_hospital_owner, t.emergency_service AS t_emergency_service, t.condition AS t_condition, t.measure_code AS t_measure_code, t.measure_name AS t_measure_name, t.score AS t_score, t.sample AS t_sample, t.stateavg AS t_stateavg FROM hospital_quality_dirty d JOIN hpivot t ON d.tid = t.tid),
cells AS (
  SELECT 'provider_number' AS attribute, provider_number IS DISTINCT FROM t_provider_number AS err FROM j
  UNION ALL SELECT 'hospital_name' AS attribute, hospital_name IS DISTINCT FROM t_hospital_name AS err FROM j
  UNION ALL SELECT 'address1' AS attribute, address1 IS DISTINCT FROM t_address1 AS err FROM j
  UNION ALL SELECT 'address2' AS attribute, address2 IS DISTINCT FROM t_address2 AS err FROM j
  UNION ALL SELECT 'address3' AS attribute, address3 IS DISTINCT FROM t_address3 AS err FROM j
  UNION ALL SELECT 'city' AS attribute, city IS DISTINCT FROM t_city AS err FROM j
  UNION ALL SELECT 'state' AS attribute, state IS DISTINCT FROM t_state AS err FROM j
  UNION ALL SELECT 'zip_code' AS attribute, zip_code IS DISTINCT FROM t_zip_code AS err FROM j
  UNION ALL SELECT 'county_name' AS attribute, county_name IS DISTINCT FROM t_county_name AS err FROM j
  UNION ALL SELECT 'phone_number' AS attribute, phone_number IS DISTINCT FROM t_phone_number AS err FROM j
  UNION ALL SELECT 'hospital_type' AS attribute, hospital_type IS DISTINCT FROM t_hospital_type AS err FROM j
  UNION ALL SELECT 'hospital_owner' AS attribute, hospital_owner IS DISTINCT FROM t_hospital_owner AS err FROM j
  UNION ALL SELECT 'emergency_service' AS attribute, emergency_service IS DISTINCT FROM t_emergency_service AS err FROM j
  UNION ALL SELECT 'condition' AS attribute, condition IS DISTINCT FROM t_condition AS err FROM j
  UNION ALL SELECT 'measure_code' AS attribute, measure_code IS DISTINCT FROM t_measure_code AS err FROM j
  UNION ALL SELECT 'measure_name' AS attribute, measure_name IS DISTINCT FROM t_measure_name AS err FROM j
  UNION ALL SELECT 'score' AS attribute, score IS DISTINCT FROM t_score AS err FROM j
  UNION ALL SELECT 'sample' AS attribute, sample IS DISTINCT FROM t_sample AS err FROM j
  UNION ALL SELECT 'stateavg' AS attribute, stateavg IS DISTINCT FROM t_stateavg AS err FROM j
),
names AS (SELECT unnest(['provider_number', 'hospital_name', 'address1', 'address2', 'address3', 'city', 'state', 'zip_code', 'county_name', 'phone_number', 'hospital_type', 'hospital_owner', 'emergency_service', 'condition', 'measure_code', 'measure_name', 'score', 'sample', 'stateavg']) AS attribute)
SELECT names.attribute, count(cells.err) AS cells, count(*) FILTER (WHERE cells.err) AS errors,
       CAST(count(*) FILTER (WHERE cells.err) AS DOUBLE) / nullif(count(cells.err), 0) AS error_rate
FROM names LEFT JOIN cells USING (attribute) GROUP BY names.attribute
