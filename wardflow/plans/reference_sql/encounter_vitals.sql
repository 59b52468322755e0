-- cohort
SELECT c.encounter_num, c.patient_num,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:9279-1' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.nval_num DESC NULLS LAST LIMIT 1) AS atemfrequenz,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:20564-1' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.nval_num DESC NULLS LAST LIMIT 1) AS saettigung,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:8480-6' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.nval_num DESC NULLS LAST LIMIT 1) AS blutdruck_sys,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:8867-4' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.nval_num DESC NULLS LAST LIMIT 1) AS herzfrequenz,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:8329-5' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.nval_num DESC NULLS LAST LIMIT 1) AS kerntemperatur,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:72514-3' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.nval_num DESC NULLS LAST LIMIT 1) AS schmerzskala
FROM study_cohort c
