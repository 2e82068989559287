WITH merged AS (
  SELECT DISTINCT * FROM (SELECT provider_id, hospital_name, city, state, CASE WHEN isnan(deaths_count) THEN NULL ELSE deaths_count END AS deaths_count, CASE WHEN isnan(pct_dying_in_hospital_estimate) THEN NULL ELSE pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN isnan(pct_dying_in_hospital_lower) THEN NULL ELSE pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN isnan(pct_dying_in_hospital_upper) THEN NULL ELSE pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN isnan(pct_icu_last_month_estimate) THEN NULL ELSE pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN isnan(pct_icu_last_month_lower) THEN NULL ELSE pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN isnan(pct_icu_last_month_upper) THEN NULL ELSE pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN isnan(days_in_hospital_last_month_estimate) THEN NULL ELSE days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN isnan(days_in_hospital_last_month_lower) THEN NULL ELSE days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN isnan(days_in_hospital_last_month_upper) THEN NULL ELSE days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN isnan(pct_hospice_enrolled_estimate) THEN NULL ELSE pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN isnan(pct_hospice_enrolled_lower) THEN NULL ELSE pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN isnan(pct_hospice_enrolled_upper) THEN NULL ELSE pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN isnan(pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN isnan(pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN isnan(pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM hospital_sheet_all UNION ALL SELECT provider_id, hospital_name, city, state, CASE WHEN isnan(deaths_count) THEN NULL ELSE deaths_count END AS deaths_count, CASE WHEN isnan(pct_dying_in_hospital_estimate) THEN NULL ELSE pct_dying_in_hospital_estimate END AS pct_dying_in_hospital_estimate, CASE WHEN isnan(pct_dying_in_hospital_lower) THEN NULL ELSE pct_dying_in_hospital_lower END AS pct_dying_in_hospital_lower, CASE WHEN isnan(pct_dying_in_hospital_upper) THEN NULL ELSE pct_dying_in_hospital_upper END AS pct_dying_in_hospital_upper, CASE WHEN isnan(pct_icu_last_month_estimate) THEN NULL ELSE pct_icu_last_month_estimate END AS pct_icu_last_month_estimate, CASE WHEN isnan(pct_icu_last_month_lower) THEN NULL ELSE pct_icu_last_month_lower END AS pct_icu_last_month_lower, CASE WHEN isnan(pct_icu_last_month_upper) THEN NULL ELSE pct_icu_last_month_upper END AS pct_icu_last_month_upper, CASE WHEN isnan(days_in_hospital_last_month_estimate) THEN NULL ELSE days_in_hospital_last_month_estimate END AS days_in_hospital_last_month_estimate, CASE WHEN isnan(days_in_hospital_last_month_lower) THEN NULL ELSE days_in_hospital_last_month_lower END AS days_in_hospital_last_month_lower, CASE WHEN isnan(days_in_hospital_last_month_upper) THEN NULL ELSE days_in_hospital_last_month_upper END AS days_in_hospital_last_month_upper, CASE WHEN isnan(pct_hospice_enrolled_estimate) THEN NULL ELSE pct_hospice_enrolled_estimate END AS pct_hospice_enrolled_estimate, CASE WHEN isnan(pct_hospice_enrolled_lower) THEN NULL ELSE pct_hospice_enrolled_lower END AS pct_hospice_enrolled_lower, CASE WHEN isnan(pct_hospice_enrolled_upper) THEN NULL ELSE pct_hospice_enrolled_upper END AS pct_hospice_enrolled_upper, CASE WHEN isnan(pct_seeing_ten_plus_physicians_estimate) THEN NULL ELSE pct_seeing_ten_plus_physicians_estimate END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN isnan(pct_seeing_ten_plus_physicians_lower) THEN NULL ELSE pct_seeing_ten_plus_physicians_lower END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN isnan(pct_seeing_ten_plus_physicians_upper) THEN NULL ELSE pct_seeing_ten_plus_physicians_upper END AS pct_seeing_ten_plus_physicians_upper FROM hospital_sheet_amc)
  WHERE provider_id IS DISTINCT FROM 999999
),
meds AS (SELECT median(CASE WHEN coalesce(merged.deaths_count, 1000000.0) >= 0 THEN coalesce(merged.deaths_count, 1000000.0) END) AS deaths_count, median(CASE WHEN coalesce(merged.pct_dying_in_hospital_estimate, 1000000.0) >= 0 THEN coalesce(merged.pct_dying_in_hospital_estimate, 1000000.0) END) AS pct_dying_in_hospital_estimate, median(CASE WHEN coalesce(merged.pct_dying_in_hospital_lower, 1000000.0) >= 0 THEN coalesce(merged.pct_dying_in_hospital_lower, 1000000.0) END) AS pct_dying_in_hospital_lower, median(CASE WHEN coalesce(merged.pct_dying_in_hospital_upper, 1000000.0) >= 0 THEN coalesce(merged.pct_dying_in_hospital_upper, 1000000.0) END) AS pct_dying_in_hospital_upper, median(CASE WHEN coalesce(merged.pct_icu_last_month_estimate, 1000000.0) >= 0 THEN coalesce(merged.pct_icu_last_month_estimate, 1000000.0) END) AS pct_icu_last_month_estimate, median(CASE WHEN coalesce(merged.pct_icu_last_month_lower, 1000000.0) >= 0 THEN coalesce(merged.pct_icu_last_month_lower, 1000000.0) END) AS pct_icu_last_month_lower, median(CASE WHEN coalesce(merged.pct_icu_last_month_upper, 1000000.0) >= 0 THEN coalesce(merged.pct_icu_last_month_upper, 1000000.0) END) AS pct_icu_last_month_upper, median(CASE WHEN coalesce(merged.days_in_hospital_last_month_estimate, 1000000.0) >= 0 THEN coalesce(merged.days_in_hospital_last_month_estimate, 1000000.0) END) AS days_in_hospital_last_month_estimate, median(CASE WHEN coalesce(merged.days_in_hospital_last_month_lower, 1000000.0) >= 0 THEN coalesce(merged.days_in_hospital_last_month_lower, 1000000.0) END) AS days_in_hospital_last_month_lower, median(CASE WHEN coalesce(merged.days_in_hospital_last_month_upper, 1000000.0) >= 0 THEN coalesce(merged.days_in_hospital_last_month_upper, 1000000.0) END) AS days_in_hospital_last_month_upper, median(CASE WHEN coalesce(merged.pct_hospice_enrolled_estimate, 1000000.0) >= 0 THEN coalesce(merged.pct_hospice_enrolled_estimate, 1000000.0) END) AS pct_hospice_enrolled_estimate, median(CASE WHEN coalesce(merged.pct_hospice_enrolled_lower, 1000000.0) >= 0 THEN coalesce(merged.pct_hospice_enrolled_lower, 1000000.0) END) AS pct_hospice_enrolled_lower, median(CASE WHEN coalesce(merged.pct_hospice_enrolled_upper, 1000000.0) >= 0 THEN coalesce(merged.pct_hospice_enrolled_upper, 1000000.0) END) AS pct_hospice_enrolled_upper, median(CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_estimate, 1000000.0) >= 0 THEN coalesce(merged.pct_seeing_ten_plus_physicians_estimate, 1000000.0) END) AS pct_seeing_ten_plus_physicians_estimate, median(CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_lower, 1000000.0) >= 0 THEN coalesce(merged.pct_seeing_ten_plus_physicians_lower, 1000000.0) END) AS pct_seeing_ten_plus_physicians_lower, median(CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_upper, 1000000.0) >= 0 THEN coalesce(merged.pct_seeing_ten_plus_physicians_upper, 1000000.0) END) AS pct_seeing_ten_plus_physicians_upper FROM merged),
repaired AS (SELECT merged.provider_id, merged.hospital_name, merged.city, merged.state, CASE WHEN CASE WHEN coalesce(merged.deaths_count, 1000000.0) < 0 THEN meds.deaths_count ELSE coalesce(merged.deaths_count, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.deaths_count, 1000000.0) < 0 THEN meds.deaths_count ELSE coalesce(merged.deaths_count, 1000000.0) END END AS deaths_count, CASE WHEN CASE WHEN coalesce(merged.pct_dying_in_hospital_estimate, 1000000.0) < 0 THEN meds.pct_dying_in_hospital_estimate ELSE coalesce(merged.pct_dying_in_hospital_estimate, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_dying_in_hospital_estimate, 1000000.0) < 0 THEN meds.pct_dying_in_hospital_estimate ELSE coalesce(merged.pct_dying_in_hospital_estimate, 1000000.0) END END AS pct_dying_in_hospital_estimate, CASE WHEN CASE WHEN coalesce(merged.pct_dying_in_hospital_lower, 1000000.0) < 0 THEN meds.pct_dying_in_hospital_lower ELSE coalesce(merged.pct_dying_in_hospital_lower, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_dying_in_hospital_lower, 1000000.0) < 0 THEN meds.pct_dying_in_hospital_lower ELSE coalesce(merged.pct_dying_in_hospital_lower, 1000000.0) END END AS pct_dying_in_hospital_lower, CASE WHEN CASE WHEN coalesce(merged.pct_dying_in_hospital_upper, 1000000.0) < 0 THEN meds.pct_dying_in_hospital_upper ELSE coalesce(merged.pct_dying_in_hospital_upper, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_dying_in_hospital_upper, 1000000.0) < 0 THEN meds.pct_dying_in_hospital_upper ELSE coalesce(merged.pct_dying_in_hospital_upper, 1000000.0) END END AS pct_dying_in_hospital_upper, CASE WHEN CASE WHEN coalesce(merged.pct_icu_last_month_estimate, 1000000.0) < 0 THEN meds.pct_icu_last_month_estimate ELSE coalesce(merged.pct_icu_last_month_estimate, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_icu_last_month_estimate, 1000000.0) < 0 THEN meds.pct_icu_last_month_estimate ELSE coalesce(merged.pct_icu_last_month_estimate, 1000000.0) END END AS pct_icu_last_month_estimate, CASE WHEN CASE WHEN coalesce(merged.pct_icu_last_month_lower, 1000000.0) < 0 THEN meds.pct_icu_last_month_lower ELSE coalesce(merged.pct_icu_last_month_lower, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_icu_last_month_lower, 1000000.0) < 0 THEN meds.pct_icu_last_month_lower ELSE coalesce(merged.pct_icu_last_month_lower, 1000000.0) END END AS pct_icu_last_month_lower, CASE WHEN CASE WHEN coalesce(merged.pct_icu_last_month_upper, 1000000.0) < 0 THEN meds.pct_icu_last_month_upper ELSE coalesce(merged.pct_icu_last_month_upper, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_icu_last_month_upper, 1000000.0) < 0 THEN meds.pct_icu_last_month_upper ELSE coalesce(merged.pct_icu_last_month_upper, 1000000.0) END END AS pct_icu_last_month_upper, CASE WHEN CASE WHEN coalesce(merged.days_in_hospital_last_month_estimate, 1000000.0) < 0 THEN meds.days_in_hospital_last_month_estimate ELSE coalesce(merged.days_in_hospital_last_month_estimate, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.days_in_hospital_last_month_estimate, 1000000.0) < 0 THEN meds.days_in_hospital_last_month_estimate ELSE coalesce(merged.days_in_hospital_last_month_estimate, 1000000.0) END END AS days_in_hospital_last_month_estimate, CASE WHEN CASE WHEN coalesce(merged.days_in_hospital_last_month_lower, 1000000.0) < 0 THEN meds.days_in_hospital_last_month_lower ELSE coalesce(merged.days_in_hospital_last_month_lower, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.days_in_hospital_last_month_lower, 1000000.0) < 0 THEN meds.days_in_hospital_last_month_lower ELSE coalesce(merged.days_in_hospital_last_month_lower, 1000000.0) END END AS days_in_hospital_last_month_lower, CASE WHEN CASE WHEN coalesce(merged.days_in_hospital_last_month_upper, 1000000.0) < 0 THEN meds.days_in_hospital_last_month_upper ELSE coalesce(merged.days_in_hospital_last_month_upper, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.days_in_hospital_last_month_upper, 1000000.0) < 0 THEN meds.days_in_hospital_last_month_upper ELSE coalesce(merged.days_in_hospital_last_month_upper, 1000000.0) END END AS days_in_hospital_last_month_upper, CASE WHEN CASE WHEN coalesce(merged.pct_hospice_enrolled_estimate, 1000000.0) < 0 THEN meds.pct_hospice_enrolled_estimate ELSE coalesce(merged.pct_hospice_enrolled_estimate, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_hospice_enrolled_estimate, 1000000.0) < 0 THEN meds.pct_hospice_enrolled_estimate ELSE coalesce(merged.pct_hospice_enrolled_estimate, 1000000.0) END END AS pct_hospice_enrolled_estimate, CASE WHEN CASE WHEN coalesce(merged.pct_hospice_enrolled_lower, 1000000.0) < 0 THEN meds.pct_hospice_enrolled_lower ELSE coalesce(merged.pct_hospice_enrolled_lower, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_hospice_enrolled_lower, 1000000.0) < 0 THEN meds.pct_hospice_enrolled_lower ELSE coalesce(merged.pct_hospice_enrolled_lower, 1000000.0) END END AS pct_hospice_enrolled_lower, CASE WHEN CASE WHEN coalesce(merged.pct_hospice_enrolled_upper, 1000000.0) < 0 THEN meds.pct_hospice_enrolled_upper ELSE coalesce(merged.pct_hospice_enrolled_upper, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_hospice_enrolled_upper, 1000000.0) < 0 THEN meds.pct_hospice_enrolled_upper ELSE coalesce(merged.pct_hospice_enrolled_upper, 1000000.0) END END AS pct_hospice_enrolled_upper, CASE WHEN CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_estimate, 1000000.0) < 0 THEN meds.pct_seeing_ten_plus_physicians_estimate ELSE coalesce(merged.pct_seeing_ten_plus_physicians_estimate, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_estimate, 1000000.0) < 0 THEN meds.pct_seeing_ten_plus_physicians_estimate ELSE coalesce(merged.pct_seeing_ten_plus_physicians_estimate, 1000000.0) END END AS pct_seeing_ten_plus_physicians_estimate, CASE WHEN CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_lower, 1000000.0) < 0 THEN meds.pct_seeing_ten_plus_physicians_lower ELSE coalesce(merged.pct_seeing_ten_plus_physicians_lower, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_lower, 1000000.0) < 0 THEN meds.pct_seeing_ten_plus_physicians_lower ELSE coalesce(merged.pct_seeing_ten_plus_physicians_lower, 1000000.0) END END AS pct_seeing_ten_plus_physicians_lower, CASE WHEN CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_upper, 1000000.0) < 0 THEN meds.pct_seeing_ten_plus_physicians_upper ELSE coalesce(merged.pct_seeing_ten_plus_physicians_upper, 1000000.0) END = 1000000.0 THEN NULL ELSE CASE WHEN coalesce(merged.pct_seeing_ten_plus_physicians_upper, 1000000.0) < 0 THEN meds.pct_seeing_ten_plus_physicians_upper ELSE coalesce(merged.pct_seeing_ten_plus_physicians_upper, 1000000.0) END END AS pct_seeing_ten_plus_physicians_upper FROM merged CROSS JOIN meds)
SELECT * FROM repaired
