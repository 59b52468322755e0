WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY encounter_num, patient_num, concept_cd, provider_id, start_date, modifier_cd, instance_num, import_date
    ORDER BY end_date DESC NULLS LAST, nval_num DESC NULLS LAST, tval_char DESC NULLS LAST, units_cd DESC NULLS LAST
  ) AS place FROM observation_fact
)
SELECT encounter_num, patient_num, concept_cd, provider_id, start_date, modifier_cd, instance_num,
  end_date, nval_num, tval_char, units_cd, import_date AS valid_from,
  lead(import_date) OVER (
    PARTITION BY encounter_num, patient_num, concept_cd, provider_id, start_date, modifier_cd, instance_num
    ORDER BY import_date NULLS FIRST
  ) AS valid_to
FROM ranked WHERE place = 1
