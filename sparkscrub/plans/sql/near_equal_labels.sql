-- All pairs of labels of a column, compared letter by letter.
WITH labels AS (
    SELECT 'indicator' AS column_name, indicator AS label, count(*) AS n FROM indicator_rows GROUP BY indicator
    UNION ALL SELECT 'place', place, count(*) FROM indicator_rows GROUP BY place
    UNION ALL SELECT 'hospital_name', hospital_name, count(*) FROM hospital_quality_dirty GROUP BY hospital_name
    UNION ALL SELECT 'measure_name', measure_name, count(*) FROM hospital_quality_dirty GROUP BY measure_name
),
pairs AS (
    SELECT a.column_name, a.label, b.label AS variant, levenshtein(lower(a.label), lower(b.label))::INTEGER AS distance,
           a.n AS label_rows, b.n AS variant_rows, greatest(length(lower(a.label)), length(lower(b.label))) AS size
    FROM labels a JOIN labels b ON a.column_name = b.column_name AND (a.n > b.n OR a.n = b.n AND a.label < b.label)
)
SELECT column_name, label, variant, distance, label_rows, variant_rows FROM pairs WHERE distance <= 2 AND 10 * distance <= size
