WITH merged AS (
  SELECT DISTINCT * FROM (SELECT provider_id, hospital_name, city, state, CASE WHEN isnan(deaths_count) THEN NULL ELSE deaths_count END AS deaths_count, CASE WHEN isnan(pct_dying_in_hospital_estimate) THEN NULL ELSE pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN isnan(pct_dying_in_hospital_lower) THEN NULL ELSE pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN isnan(pct_dying_in_hospital_upper) THEN NULL ELSE pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN isnan(pct_icu_last_month_estimate) THEN NULL ELSE pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN isnan(pct_icu_last_month_lower) THEN NULL ELSE pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN isnan(pct_icu_last_month_upper) THEN NULL ELSE pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN isnan(days_in_hospital_last_month_estimate) THEN NULL ELSE days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN isnan(days_in_hospital_last_month_lower) THEN NULL ELSE days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN isnan(days_in_hospital_last_month_upper) THEN NULL ELSE days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN isnan(pct_hospice_enrolled_estimate) THEN NULL ELSE pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN isnan(pct_hospice_enrolled_lower) THEN NULL ELSE pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN isnan(pct_hospice_enrolled_upper) THEN NULL ELSE pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN isnan(pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN isnan(pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN isnan(pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM hospital_sheet_all UNION ALL SELECT provider_id, hospital_name, city, state, CASE WHEN isnan(deaths_count) THEN NULL ELSE deaths_count END AS deaths_count, CASE WHEN isnan(pct_dying_in_hospital_estimate) THEN NULL ELSE pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN isnan(pct_dying_in_hospital_lower) THEN NULL ELSE pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN isnan(pct_dying_in_hospital_upper) THEN NULL ELSE pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN isnan(pct_icu_last_month_estimate) THEN NULL ELSE pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN isnan(pct_icu_last_month_lower) THEN NULL ELSE pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN isnan(pct_icu_last_month_upper) THEN NULL ELSE pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN isnan(days_in_hospital_last_month_estimate) THEN NULL ELSE days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN isnan(days_in_hospital_last_month_lower) THEN NULL ELSE days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN isnan(days_in_hospital_last_month_upper) THEN NULL ELSE days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN isnan(pct_hospice_enrolled_estimate) THEN NULL ELSE pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN isnan(pct_hospice_enrolled_lower) THEN NULL ELSE pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN isnan(pct_hospice_enrolled_upper) THEN NULL ELSE pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN isnan(pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN isnan(pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN isnan(pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM hospital_sheet_amc)
  WHERE provider_id IS DISTINCT FROM 999999
),
meds AS (SELECT median(CASE WHEN merged.deaths_count >= 0 THEN merged.deaths_count END) AS deaths_count, median(CASE WHEN merged.pct_dying_in_hospital_estimate >= 0 THEN merged.pct_dying_in_hospital_estimate END) AS pct_dying_in_hospital_estimate, median(CASE WHEN merged.pct_dying_in_hospital_lower >= 0 THEN merged.pct_dying_in_hospital_lower END) AS pct_dying_in_hospital_lower, median(CASE WHEN merged.pct_dying_in_hospital_upper >= 0 THEN merged.pct_dying_in_hospital_upper END) AS pct_dying_in_hospital_upper, median(CASE WHEN merged.pct_icu_last_month_estimate >= 0 THEN merged.pct_icu_last_month_estimate END) AS pct_icu_last_month_estimate, median(CASE WHEN merged.pct_icu_last_month_lower >= 0 THEN merged.pct_icu_last_month_lower END) AS pct_icu_last_month_lower, median(CASE WHEN merged.pct_icu_last_month_upper >= 0 THEN merged.pct_icu_last_month_upper END) AS pct_icu_last_month_upper, median(CASE WHEN merged.days_in_hospital_last_month_estimate >= 0 THEN merged.days_in_hospital_last_month_estimate END) AS days_in_hospital_last_month_estimate, median(CASE WHEN merged.days_in_hospital_last_month_lower >= 0 THEN merged.days_in_hospital_last_month_lower END) AS days_in_hospital_last_month_lower, median(CASE WHEN merged.days_in_hospital_last_month_upper >= 0 THEN merged.days_in_hospital_last_month_upper END) AS days_in_hospital_last_month_upper, median(CASE WHEN merged.pct_hospice_enrolled_estimate >= 0 THEN merged.pct_hospice_enrolled_estimate END) AS pct_hospice_enrolled_estimate, median(CASE WHEN merged.pct_hospice_enrolled_lower >= 0 THEN merged.pct_hospice_enrolled_lower END) AS pct_hospice_enrolled_lower, median(CASE WHEN merged.pct_hospice_enrolled_upper >= 0 THEN merged.pct_hospice_enrolled_upper END) AS pct_hospice_enrolled_upper, median(CASE WHEN merged.pct_seeing_ten_plus_physicians_estimate >= 0 THEN merged.pct_seeing_ten_plus_physicians_estimate END) AS pct_seeing_ten_plus_physicians_estimate, median(CASE WHEN merged.pct_seeing_ten_plus_physicians_lower >= 0 THEN merged.pct_seeing_ten_plus_physicians_lower END) AS pct_seeing_ten_plus_physicians_lower, median(CASE WHEN merged.pct_seeing_ten_plus_physicians_upper >= 0 THEN merged.pct_seeing_ten_plus_physicians_upper END) AS pct_seeing_ten_plus_physicians_upper FROM merged),
repaired AS (SELECT merged.provider_id, merged.hospital_name, merged.city, merged.state, CASE WHEN merged.deaths_count < 0 THEN meds.deaths_count ELSE merged.deaths_count END AS deaths_count, CASE WHEN merged.pct_dying_in_hospital_estimate < 0 THEN meds.pct_dying_in_hospital_estimate ELSE merged.pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN merged.pct_dying_in_hospital_lower < 0 THEN meds.pct_dying_in_hospital_lower ELSE merged.pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN merged.pct_dying_in_hospital_upper < 0 THEN meds.pct_dying_in_hospital_upper ELSE merged.pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN merged.pct_icu_last_month_estimate < 0 THEN meds.pct_icu_last_month_estimate ELSE merged.pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN merged.pct_icu_last_month_lower < 0 THEN meds.pct_icu_last_month_lower ELSE merged.pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN merged.pct_icu_last_month_upper < 0 THEN meds.pct_icu_last_month_upper ELSE merged.pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN merged.days_in_hospital_last_month_estimate < 0 THEN meds.days_in_hospital_last_month_estimate ELSE merged.days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN merged.days_in_hospital_last_month_lower < 0 THEN meds.days_in_hospital_last_month_lower ELSE merged.days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN merged.days_in_hospital_last_month_upper < 0 THEN meds.days_in_hospital_last_month_upper ELSE merged.days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN merged.pct_hospice_enrolled_estimate < 0 THEN meds.pct_hospice_enrolled_estimate ELSE merged.pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN merged.pct_hospice_enrolled_lower < 0 THEN meds.pct_hospice_enrolled_lower ELSE merged.pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN merged.pct_hospice_enrolled_upper < 0 THEN meds.pct_hospice_enrolled_upper ELSE merged.pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN merged.pct_seeing_ten_plus_physicians_estimate < 0 THEN meds.pct_seeing_ten_plus_physicians_estimate ELSE merged.pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN merged.pct_seeing_ten_plus_physicians_lower < 0 THEN meds.pct_seeing_ten_plus_physicians_lower ELSE merged.pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN merged.pct_seeing_ten_plus_physicians_upper < 0 THEN meds.pct_seeing_ten_plus_physicians_upper ELSE merged.pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM merged CROSS JOIN meds),
all_long AS (
  SELECT provider_id, hospital_name, city, state, 'deaths_count' AS category, deaths_count AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_dying_in_hospital_estimate' AS category, pct_dying_in_hospital_estimate AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_dying_in_hospital_lower' AS category, pct_dying_in_hospital_lower AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_dying_in_hospital_upper' AS category, pct_dying_in_hospital_upper AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_icu_last_month_estimate' AS category, pct_icu_last_month_estimate AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_icu_last_month_lower' AS category, pct_icu_last_month_lower AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_icu_last_month_upper' AS category, pct_icu_last_month_upper AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'days_in_hospital_last_month_estimate' AS category, days_in_hospital_last_month_estimate AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'days_in_hospital_last_month_lower' AS category, days_in_hospital_last_month_lower AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'days_in_hospital_last_month_upper' AS category, days_in_hospital_last_month_upper AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_hospice_enrolled_estimate' AS category, pct_hospice_enrolled_estimate AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_hospice_enrolled_lower' AS category, pct_hospice_enrolled_lower AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_hospice_enrolled_upper' AS category, pct_hospice_enrolled_upper AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_seeing_ten_plus_physicians_estimate' AS category, pct_seeing_ten_plus_physicians_estimate AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_seeing_ten_plus_physicians_lower' AS category, pct_seeing_ten_plus_physicians_lower AS value FROM repaired
  UNION ALL SELECT provider_id, hospital_name, city, state, 'pct_seeing_ten_plus_physicians_upper' AS category, pct_seeing_ten_plus_physicians_upper AS value FROM repaired
),
long AS (
  SELECT * FROM all_long a
  WHERE NOT EXISTS (
    SELECT 1 FROM all_long b
    WHERE b.category = 'pct_dying_in_hospital_estimate' AND b.value IS NULL
      AND a.provider_id IS NOT DISTINCT FROM b.provider_id)
    AND (contains(category, 'estimate') OR category = 'deaths_count')
)
SELECT * FROM long
