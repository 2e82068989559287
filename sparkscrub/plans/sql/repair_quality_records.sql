-- The most frequent value among the records of the same hospital, or of the same measure.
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
)
SELECT * FROM repaired
