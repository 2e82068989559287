-- Figures for all genders or races that lie outside the range of their parts.
WITH valued AS (
    SELECT * REPLACE (CASE WHEN indicator LIKE '%.' THEN left(indicator, length(indicator) - 1) ELSE indicator END AS indicator)
    FROM indicator_rows WHERE value IS NOT NULL AND NOT isnan(value)
),
genders AS (
    SELECT 'gender' AS dimension, w.indicator_category, w.indicator, w.year, w.gender, w.race_ethnicity, w.place, w.value, w.n,
           count(DISTINCT p.gender) AS parts, min(p.value) AS part_min, max(p.value) AS part_max
    FROM (SELECT *, row_number() OVER () AS n FROM valued WHERE gender = 'Both') w
    JOIN valued p ON p.gender IN ('Female', 'Male') AND w.indicator_category IS NOT DISTINCT FROM p.indicator_category AND w.indicator IS NOT DISTINCT FROM p.indicator AND w.year IS NOT DISTINCT FROM p.year AND w.race_ethnicity IS NOT DISTINCT FROM p.race_ethnicity AND w.place IS NOT DISTINCT FROM p.place
    GROUP BY ALL
),
races AS (
    SELECT 'race_ethnicity' AS dimension, w.indicator_category, w.indicator, w.year, w.gender, w.race_ethnicity, w.place, w.value, w.n,
           count(DISTINCT p.race_ethnicity) AS parts, min(p.value) AS part_min, max(p.value) AS part_max
    FROM (SELECT *, row_number() OVER () AS n FROM valued WHERE race_ethnicity = 'All') w
    JOIN valued p ON p.race_ethnicity <> 'All' AND w.indicator_category IS NOT DISTINCT FROM p.indicator_category AND w.indicator IS NOT DISTINCT FROM p.indicator AND w.year IS NOT DISTINCT FROM p.year AND w.gender IS NOT DISTINCT FROM p.gender AND w.place IS NOT DISTINCT FROM p.place
    GROUP BY ALL
)
SELECT * EXCLUDE (n) FROM (SELECT * FROM genders UNION ALL SELECT * FROM races)
WHERE parts >= 2 AND (value < part_min OR value > part_max)
