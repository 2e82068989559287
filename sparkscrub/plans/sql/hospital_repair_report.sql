WITH merged AS (
  SELECT DISTINCT * FROM (SELECT provider_id, hospital_name, city, state, CASE WHEN isnan(deaths_count) THEN NULL ELSE deaths_count END AS deaths_count, CASE WHEN isnan(pct_dying_in_hospital_estimate) THEN NULL ELSE pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN isnan(pct_dying_in_hospital_lower) THEN NULL ELSE pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN isnan(pct_dying_in_hospital_upper) THEN NULL ELSE pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN isnan(pct_icu_last_month_estimate) THEN NULL ELSE pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN isnan(pct_icu_last_month_lower) THEN NULL ELSE pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN isnan(pct_icu_last_month_upper) THEN NULL ELSE pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN isnan(days_in_hospital_last_month_estimate) THEN NULL ELSE days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN isnan(days_in_hospital_last_month_lower) THEN NULL ELSE days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN isnan(days_in_hospital_last_month_upper) THEN NULL ELSE days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN isnan(pct_hospice_enrolled_estimate) THEN NULL ELSE pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN isnan(pct_hospice_enrolled_lower) THEN NULL ELSE pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN isnan(pct_hospice_enrolled_upper) THEN NULL ELSE pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN isnan(pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN isnan(pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN isnan(pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM hospital_sheet_all UNION ALL SELECT provider_id, hospital_name, city, state, CASE WHEN isnan(deaths_count) THEN NULL ELSE deaths_count END AS deaths_count, CASE WHEN isnan(pct_dying_in_hospital_estimate) THEN NULL ELSE pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN isnan(pct_dying_in_hospital_lower) THEN NULL ELSE pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN isnan(pct_dying_in_hospital_upper) THEN NULL ELSE pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN isnan(pct_icu_last_month_estimate) THEN NULL ELSE pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN isnan(pct_icu_last_month_lower) THEN NULL ELSE pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN isnan(pct_icu_last_month_upper) THEN NULL ELSE pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN isnan(days_in_hospital_last_month_estimate) THEN NULL ELSE days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN isnan(days_in_hospital_last_month_lower) THEN NULL ELSE days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN isnan(days_in_hospital_last_month_upper) THEN NULL ELSE days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN isnan(pct_hospice_enrolled_estimate) THEN NULL ELSE pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN isnan(pct_hospice_enrolled_lower) THEN NULL ELSE pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN isnan(pct_hospice_enrolled_upper) THEN NULL ELSE pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN isnan(pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN isnan(pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN isnan(pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM hospital_sheet_amc)
  WHERE provider_id IS DISTINCT FROM 999999
)
SELECT measure, count(*) AS rows, count(*) - count(v) AS missing,
  count(*) FILTER (WHERE v < 0) AS negatives,
  median(v) FILTER (WHERE v >= 0) AS median_used
FROM merged UNPIVOT INCLUDE NULLS (v FOR measure IN (deaths_count, pct_dying_in_hospital_estimate, pct_dying_in_hospital_lower, pct_dying_in_hospital_upper, pct_icu_last_month_estimate, pct_icu_last_month_lower, pct_icu_last_month_upper, days_in_hospital_last_month_estimate, days_in_hospital_last_month_lower, days_in_hospital_last_month_upper, pct_hospice_enrolled_estimate, pct_hospice_enrolled_lower, pct_hospice_enrolled_upper, pct_seeing_ten_plus_physicians_estimate, pct_seeing_ten_plus_physicians_lower, pct_seeing_ten_plus_physicians_upper))
GROUP BY measure
