-- The repair of the quality records against the ground truth, per attribute.
WITH hospital_cells AS (
    UNPIVOT (SELECT provider_number, hospital_name, address1, address2, address3, city, state, zip_code, county_name, phone_number, hospital_type, hospital_owner, emergency_service FROM hospital_quality_dirty) ON hospital_name, address1, address2, address3, city, state, zip_code, county_name, phone_number, hospital_type, hospital_owner, emergency_service INTO NAME attribute VALUE cell
),
hospital_ranked AS (
    SELECT provider_number, attribute, cell,
           row_number() OVER (PARTITION BY provider_number, attribute ORDER BY count(*) DESC, cell) AS place
    FROM hospital_cells GROUP BY provider_number, attribute, cell
),
hospital_best AS (
    SELECT provider_number,
           max(cell) FILTER (WHERE attribute = 'hospital_name') AS hospital_name,
           max(cell) FILTER (WHERE attribute = 'address1') AS address1,
           max(cell) FILTER (WHERE attribute = 'address2') AS address2,
           max(cell) FILTER (WHERE attribute = 'address3') AS address3,
           max(cell) FILTER (WHERE attribute = 'city') AS city,
           max(cell) FILTER (WHERE attribute = 'state') AS state,
           max(cell) FILTER (WHERE attribute = 'zip_code') AS zip_code,
           max(cell) FILTER (WHERE attribute = 'county_name') AS county_name,
           max(cell) FILTER (WHERE attribute = 'phone_number') AS phone_number,
           max(cell) FILTER (WHERE attribute = 'hospital_type') AS hospital_type,
           max(cell) FILTER (WHERE attribute = 'hospital_owner') AS hospital_owner,
           max(cell) FILTER (WHERE attribute = 'emergency_service') AS emergency_service
    FROM hospital_ranked WHERE place = 1 GROUP BY provider_number
),
measure_cells AS (
    UNPIVOT (SELECT measure_code, condition, measure_name FROM hospital_quality_dirty) ON condition, measure_name INTO NAME attribute VALUE cell
),
measure_ranked AS (
    SELECT measure_code, attribute, cell,
           row_number() OVER (PARTITION BY measure_code, attribute ORDER BY count(*) DESC, cell) AS place
    FROM measure_cells GROUP BY measure_code, attribute, cell
),
measure_best AS (
    SELECT measure_code,
           max(cell) FILTER (WHERE attribute = 'condition') AS condition,
           max(cell) FILTER (WHERE attribute = 'measure_name') AS measure_name
    FROM measure_ranked WHERE place = 1 GROUP BY measure_code
),
repaired AS (
    SELECT d.tid, d.provider_number, h.hospital_name, h.address1, h.address2, h.address3, h.city, h.state, h.zip_code, h.county_name, h.phone_number, h.hospital_type, h.hospital_owner, h.emergency_service, m.condition, d.measure_code, m.measure_name, d.score, d.sample, d.stateavg
    FROM hospital_quality_dirty d
    LEFT JOIN hospital_best h ON h.provider_number IS NOT DISTINCT FROM d.provider_number
    LEFT JOIN measure_best m ON m.measure_code IS NOT DISTINCT FROM d.measure_code
),
truth AS (
    SELECT tid, max(correct_val) FILTER (WHERE attribute = 'provider_number') AS provider_number,
           max(correct_val) FILTER (WHERE attribute = 'hospital_name') AS hospital_name,
           max(correct_val) FILTER (WHERE attribute = 'address1') AS address1,
           max(correct_val) FILTER (WHERE attribute = 'address2') AS address2,
           max(correct_val) FILTER (WHERE attribute = 'address3') AS address3,
           max(correct_val) FILTER (WHERE attribute = 'city') AS city,
           max(correct_val) FILTER (WHERE attribute = 'state') AS state,
           max(correct_val) FILTER (WHERE attribute = 'zip_code') AS zip_code,
           max(correct_val) FILTER (WHERE attribute = 'county_name') AS county_name,
           max(correct_val) FILTER (WHERE attribute = 'phone_number') AS phone_number,
           max(correct_val) FILTER (WHERE attribute = 'hospital_type') AS hospital_type,
           max(correct_val) FILTER (WHERE attribute = 'hospital_owner') AS hospital_owner,
           max(correct_val) FILTER (WHERE attribute = 'emergency_service') AS emergency_service,
           max(correct_val) FILTER (WHERE attribute = 'condition') AS condition,
           max(correct_val) FILTER (WHERE attribute = 'measure_code') AS measure_code,
           max(correct_val) FILTER (WHERE attribute = 'measure_name') AS measure_name,
           max(correct_val) FILTER (WHERE attribute = 'score') AS score,
           max(correct_val) FILTER (WHERE attribute = 'sample') AS sample,
           max(correct_val) FILTER (WHERE attribute = 'stateavg') AS stateavg
    FROM hospital_quality_truth GROUP BY tid
),
cells AS (
SELECT 'provider_number' AS attribute, d.provider_number AS dirty, r.provider_number AS repaired, t.provider_number AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'hospital_name' AS attribute, d.hospital_name AS dirty, r.hospital_name AS repaired, t.hospital_name AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'address1' AS attribute, d.address1 AS dirty, r.address1 AS repaired, t.address1 AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'address2' AS attribute, d.address2 AS dirty, r.address2 AS repaired, t.address2 AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'address3' AS attribute, d.address3 AS dirty, r.address3 AS repaired, t.address3 AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'city' AS attribute, d.city AS dirty, r.city AS repaired, t.city AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'state' AS attribute, d.state AS dirty, r.state AS repaired, t.state AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'zip_code' AS attribute, d.zip_code AS dirty, r.zip_code AS repaired, t.zip_code AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'county_name' AS attribute, d.county_name AS dirty, r.county_name AS repaired, t.county_name AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'phone_number' AS attribute, d.phone_number AS dirty, r.phone_number AS repaired, t.phone_number AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'hospital_type' AS attribute, d.hospital_type AS dirty, r.hospital_type AS repaired, t.hospital_type AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'hospital_owner' AS attribute, d.hospital_owner AS dirty, r.hospital_owner AS repaired, t.hospital_owner AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'emergency_service' AS attribute, d.emergency_service AS dirty, r.emergency_service AS repaired, t.emergency_service AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'condition' AS attribute, d.condition AS dirty, r.condition AS repaired, t.condition AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'measure_code' AS attribute, d.measure_code AS dirty, r.measure_code AS repaired, t.measure_code AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'measure_name' AS attribute, d.measure_name AS dirty, r.measure_name AS repaired, t.measure_name AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'score' AS attribute, d.score AS dirty, r.score AS repaired, t.score AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'sample' AS attribute, d.sample AS dirty, r.sample AS repaired, t.sample AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
    UNION ALL SELECT 'stateavg' AS attribute, d.stateavg AS dirty, r.stateavg AS repaired, t.stateavg AS truth FROM hospital_quality_dirty d JOIN repaired r USING (tid) JOIN truth t USING (tid)
),
counted AS (
    SELECT attribute,
           count(*) FILTER (WHERE dirty IS DISTINCT FROM truth) AS errors,
           count(*) FILTER (WHERE repaired IS DISTINCT FROM dirty) AS changed,
           count(*) FILTER (WHERE repaired IS DISTINCT FROM dirty AND repaired IS NOT DISTINCT FROM truth) AS fixed,
           count(*) FILTER (WHERE repaired IS DISTINCT FROM dirty AND dirty IS NOT DISTINCT FROM truth) AS damaged
    FROM cells GROUP BY attribute
)
SELECT *, fixed / nullif(changed, 0) AS precision, fixed / nullif(errors, 0) AS recall FROM counted
