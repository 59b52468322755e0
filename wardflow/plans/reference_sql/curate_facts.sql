SELECT encounter_num, patient_num, concept_cd, provider_id, modifier_cd, instance_num, start_date, end_date,
       nval_num, tval_char, units_cd, import_date
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY encounter_num, patient_num, concept_cd, provider_id, start_date, modifier_cd, instance_num
               ORDER BY import_date DESC NULLS LAST, end_date DESC NULLS LAST, nval_num DESC NULLS LAST,
                        tval_char DESC NULLS LAST, units_cd DESC NULLS LAST) AS rn
    FROM observation_fact
) versions
WHERE rn = 1
