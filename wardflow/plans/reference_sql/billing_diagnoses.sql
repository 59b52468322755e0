-- cohort
SELECT r.*,
       CASE WHEN r."zugehörige_hd" IS NOT NULL AND r."zugehörige_hd" <> '' THEN r.icd_diagnosesicherheit END
           AS "sekundär_diagnosesicherheit",
       CASE WHEN r."zugehörige_hd" IS NOT NULL AND r."zugehörige_hd" <> '' THEN r.icd_lokalisierung END
           AS "sekundär_lokalisierung"
FROM (
    SELECT a.encounter_num, a.icd_code,
           (SELECT s.tval_char FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = 'P21' AND s.modifier_cd = 'diagType'
               AND substr(s.concept_cd, 9) = a.icd_code
             ORDER BY s.start_date DESC NULLS LAST, s.tval_char DESC NULLS LAST LIMIT 1) AS diagnoseart,
           (SELECT substr(s.tval_char, 9) AS v FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = 'P21' AND s.modifier_cd = 'sdFrom'
               AND substr(s.concept_cd, 9) = a.icd_code
             ORDER BY s.start_date DESC NULLS LAST, v DESC NULLS LAST LIMIT 1) AS "zugehörige_hd",
           (SELECT CAST(s.nval_num AS VARCHAR) FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = 'P21' AND s.modifier_cd = 'cdVersion'
               AND substr(s.concept_cd, 9) = a.icd_code
             ORDER BY s.start_date DESC NULLS LAST, s.nval_num DESC NULLS LAST LIMIT 1) AS icd_version,
           (SELECT s.tval_char FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = 'P21' AND s.modifier_cd = 'certainty'
               AND substr(s.concept_cd, 9) = a.icd_code
             ORDER BY s.start_date DESC NULLS LAST, s.tval_char DESC NULLS LAST LIMIT 1) AS icd_diagnosesicherheit,
           (SELECT s.tval_char FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = 'P21' AND s.modifier_cd = 'localisation'
               AND substr(s.concept_cd, 9) = a.icd_code
             ORDER BY s.start_date DESC NULLS LAST, s.tval_char DESC NULLS LAST LIMIT 1) AS icd_lokalisierung
    FROM (
        SELECT f.encounter_num, f.instance_num, substr(f.concept_cd, 9) AS icd_code
        FROM observation_fact f
        JOIN study_cohort c ON c.encounter_num = f.encounter_num
        WHERE f.concept_cd LIKE 'ICD10GM:%' AND f.provider_id = 'P21' AND f.modifier_cd = '@'
    ) a
) r
