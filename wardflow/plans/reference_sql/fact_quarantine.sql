WITH numbered AS (
    SELECT f.*,
           row_number() OVER (PARTITION BY encounter_num, patient_num, concept_cd, provider_id, modifier_cd,
                                           instance_num, start_date, end_date, nval_num, tval_char, units_cd,
                                           import_date) AS copy
    FROM observation_fact f
),
checked AS (
    SELECT n.*,
           concat_ws(',',
               CASE WHEN n.encounter_num NOT IN (SELECT encounter_num FROM visit_dimension) THEN 'no_visit' END,
               CASE WHEN n.patient_num NOT IN (SELECT patient_num FROM patient_dimension) THEN 'no_patient' END,
               CASE WHEN n.start_date IS NULL THEN 'no_start' END,
               CASE WHEN n.copy > 1 THEN 'repeat' END) AS reasons
    FROM numbered n
)
SELECT encounter_num, patient_num, concept_cd, provider_id, modifier_cd, instance_num, start_date, end_date,
       nval_num, tval_char, units_cd, import_date, reasons
FROM checked WHERE reasons <> ''
