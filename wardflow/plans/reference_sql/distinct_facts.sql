SELECT encounter_num, patient_num, concept_cd, provider_id, modifier_cd, instance_num, start_date, end_date,
       nval_num, tval_char, units_cd, import_date, count(*) AS n_copies
FROM observation_fact
GROUP BY ALL
