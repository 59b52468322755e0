-- cohort
SELECT c.encounter_num, c.patient_num,
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:9269-2' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS gcs_summe,
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:9267-6' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS gcs_augen,
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:9270-0' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS gcs_verbal,
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = 'LOINC:9268-4' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS gcs_motorisch,
       (SELECT CASE substr(f.concept_cd, 12) WHEN 'D' THEN 'weit' WHEN 'M' THEN 'mittel' WHEN 'C' THEN 'eng' WHEN 'UNK' THEN 'unbekannt' ELSE substr(f.concept_cd, 12) END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:SPPL:%' AND f.modifier_cd = '$REGISTRY:TSITE:R'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS pupillenweite_rechts,
       (SELECT CASE substr(f.concept_cd, 12) WHEN 'D' THEN 'weit' WHEN 'M' THEN 'mittel' WHEN 'C' THEN 'eng' WHEN 'UNK' THEN 'unbekannt' ELSE substr(f.concept_cd, 12) END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:SPPL:%' AND f.modifier_cd = '$REGISTRY:TSITE:L'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS pupillenweite_links,
       (SELECT CASE substr(f.concept_cd, 12) WHEN 'B' THEN 'prompt' WHEN 'D' THEN 'traege' WHEN 'A' THEN 'keine' WHEN 'UNK' THEN 'unbekannt' ELSE substr(f.concept_cd, 12) END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:RPPL:%' AND f.modifier_cd = '$REGISTRY:TSITE:R'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS pupillenreaktion_rechts,
       (SELECT CASE substr(f.concept_cd, 12) WHEN 'B' THEN 'prompt' WHEN 'D' THEN 'traege' WHEN 'A' THEN 'keine' WHEN 'UNK' THEN 'unbekannt' ELSE substr(f.concept_cd, 12) END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:RPPL:%' AND f.modifier_cd = '$REGISTRY:TSITE:L'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS pupillenreaktion_links,
       (SELECT CAST(round(f.nval_num, 0) AS DECIMAL(18,0)) AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND (f.concept_cd = 'LOINC:75859-9' OR f.concept_cd LIKE 'RANKIN:%') AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS rankin
FROM study_cohort c
