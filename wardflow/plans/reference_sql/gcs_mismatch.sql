-- cohort
, n AS ({encounter_neurology})
SELECT encounter_num, patient_num, gcs_summe,
       gcs_augen + gcs_verbal + gcs_motorisch AS item_sum,
       gcs_summe - (gcs_augen + gcs_verbal + gcs_motorisch) AS difference
FROM n
WHERE gcs_summe IS NOT NULL AND gcs_augen IS NOT NULL AND gcs_verbal IS NOT NULL AND gcs_motorisch IS NOT NULL
  AND gcs_summe <> gcs_augen + gcs_verbal + gcs_motorisch
