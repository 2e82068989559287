WITH a AS (SELECT DISTINCT * FROM hospital_sheet_all WHERE provider_id IS DISTINCT FROM 999999),
b AS (SELECT * FROM hospital_sheet_amc WHERE provider_id IS DISTINCT FROM 999999),
cells AS (
  SELECT a.provider_id, 'deaths_count' AS measure, CASE WHEN isnan(a.deaths_count) THEN NULL ELSE a.deaths_count END AS value_all, CASE WHEN isnan(b.deaths_count) THEN NULL ELSE b.deaths_count END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_dying_in_hospital_estimate' AS measure, CASE WHEN isnan(a.pct_dying_in_hospital_estimate) THEN NULL ELSE a.pct_dying_in_hospital_estimate END AS value_all, CASE WHEN isnan(b.pct_dying_in_hospital_estimate) THEN NULL ELSE b.pct_dying_in_hospital_estimate END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_dying_in_hospital_lower' AS measure, CASE WHEN isnan(a.pct_dying_in_hospital_lower) THEN NULL ELSE a.pct_dying_in_hospital_lower END AS value_all, CASE WHEN isnan(b.pct_dying_in_hospital_lower) THEN NULL ELSE b.pct_dying_in_hospital_lower END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_dying_in_hospital_upper' AS measure, CASE WHEN isnan(a.pct_dying_in_hospital_upper) THEN NULL ELSE a.pct_dying_in_hospital_upper END AS value_all, CASE WHEN isnan(b.pct_dying_in_hospital_upper) THEN NULL ELSE b.pct_dying_in_hospital_upper END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_icu_last_month_estimate' AS measure, CASE WHEN isnan(a.pct_icu_last_month_estimate) THEN NULL ELSE a.pct_icu_last_month_estimate END AS value_all, CASE WHEN isnan(b.pct_icu_last_month_estimate) THEN NULL ELSE b.pct_icu_last_month_estimate END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_icu_last_month_lower' AS measure, CASE WHEN isnan(a.pct_icu_last_month_lower) THEN NULL ELSE a.pct_icu_last_month_lower END AS value_all, CASE WHEN isnan(b.pct_icu_last_month_lower) THEN NULL ELSE b.pct_icu_last_month_lower END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_icu_last_month_upper' AS measure, CASE WHEN isnan(a.pct_icu_last_month_upper) THEN NULL ELSE a.pct_icu_last_month_upper END AS value_all, CASE WHEN isnan(b.pct_icu_last_month_upper) THEN NULL ELSE b.pct_icu_last_month_upper END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'days_in_hospital_last_month_estimate' AS measure, CASE WHEN isnan(a.days_in_hospital_last_month_estimate) THEN NULL ELSE a.days_in_hospital_last_month_estimate END AS value_all, CASE WHEN isnan(b.days_in_hospital_last_month_estimate) THEN NULL ELSE b.days_in_hospital_last_month_estimate END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'days_in_hospital_last_month_lower' AS measure, CASE WHEN isnan(a.days_in_hospital_last_month_lower) THEN NULL ELSE a.days_in_hospital_last_month_lower END AS value_all, CASE WHEN isnan(b.days_in_hospital_last_month_lower) THEN NULL ELSE b.days_in_hospital_last_month_lower END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'days_in_hospital_last_month_upper' AS measure, CASE WHEN isnan(a.days_in_hospital_last_month_upper) THEN NULL ELSE a.days_in_hospital_last_month_upper END AS value_all, CASE WHEN isnan(b.days_in_hospital_last_month_upper) THEN NULL ELSE b.days_in_hospital_last_month_upper END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_hospice_enrolled_estimate' AS measure, CASE WHEN isnan(a.pct_hospice_enrolled_estimate) THEN NULL ELSE a.pct_hospice_enrolled_estimate END AS value_all, CASE WHEN isnan(b.pct_hospice_enrolled_estimate) THEN NULL ELSE b.pct_hospice_enrolled_estimate END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_hospice_enrolled_lower' AS measure, CASE WHEN isnan(a.pct_hospice_enrolled_lower) THEN NULL ELSE a.pct_hospice_enrolled_lower END AS value_all, CASE WHEN isnan(b.pct_hospice_enrolled_lower) THEN NULL ELSE b.pct_hospice_enrolled_lower END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_hospice_enrolled_upper' AS measure, CASE WHEN isnan(a.pct_hospice_enrolled_upper) THEN NULL ELSE a.pct_hospice_enrolled_upper END AS value_all, CASE WHEN isnan(b.pct_hospice_enrolled_upper) THEN NULL ELSE b.pct_hospice_enrolled_upper END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_seeing_ten_plus_physicians_estimate' AS measure, CASE WHEN isnan(a.pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE a.pct_seeing_ten_plus_physicians_estimate END AS value_all, CASE WHEN isnan(b.pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE b.pct_seeing_ten_plus_physicians_estimate END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_seeing_ten_plus_physicians_lower' AS measure, CASE WHEN isnan(a.pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE a.pct_seeing_ten_plus_physicians_lower END AS value_all, CASE WHEN isnan(b.pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE b.pct_seeing_ten_plus_physicians_lower END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
  UNION ALL SELECT a.provider_id, 'pct_seeing_ten_plus_physicians_upper' AS measure, CASE WHEN isnan(a.pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE a.pct_seeing_ten_plus_physicians_upper END AS value_all, CASE WHEN isnan(b.pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE b.pct_seeing_ten_plus_physicians_upper END AS value_amc FROM a JOIN b ON a.provider_id = b.provider_id
)
SELECT provider_id, measure, value_all, value_amc, value_amc - value_all AS change
FROM cells
WHERE value_all IS DISTINCT FROM value_amc
