-- At each month's end: the latest figure of every key reported by then, compared with its last one.
WITH valued AS (
    SELECT *, date_trunc('month', reported_at)::DATE AS reported_in FROM indicator_rows WHERE value IS NOT NULL AND NOT isnan(value)
),
keys AS (
    SELECT indicator_category, indicator, year, gender, race_ethnicity, place, list({'month': reported_in, 'at': reported_at, 'value': value} ORDER BY reported_at DESC, value DESC) AS reports
    FROM valued GROUP BY ALL
),
months AS (
    SELECT indicator, year,
           unnest(generate_series(min(reported_in), (SELECT max(reported_in) FROM valued), INTERVAL 1 MONTH))::DATE AS month
    FROM valued GROUP BY indicator, year
),
known AS (
    SELECT m.month, m.indicator, m.year, list_filter(k.reports, lambda r: r.month <= m.month)[1].value AS figure, k.reports[1].value AS last_figure
    FROM months m JOIN keys k ON m.indicator IS NOT DISTINCT FROM k.indicator AND m.year IS NOT DISTINCT FROM k.year
)
SELECT month, indicator, year, count(figure) AS figures, avg(figure) AS mean_value,
       count(*) FILTER (WHERE figure <> last_figure) AS revised_later
FROM known WHERE figure IS NOT NULL GROUP BY month, indicator, year
