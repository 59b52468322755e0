-- cohort
SELECT a.encounter_num, a.icd_code,
       (SELECT max('f') FROM observation_fact s
         WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
           AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = '@'
           AND substr(s.concept_cd, 9) = a.icd_code AND s.modifier_cd = '$REGISTRY:DIAG:F') AS diagnose_fuehrend,
       (SELECT max(substr(s.modifier_cd, 12)) FROM observation_fact s
         WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
           AND s.concept_cd LIKE 'ICD10GM:%' AND s.provider_id = '@'
           AND substr(s.concept_cd, 9) = a.icd_code
           AND s.modifier_cd LIKE '$REGISTRY:DIAG:%' AND s.modifier_cd <> '$REGISTRY:DIAG:F') AS diagnose_zusatz
FROM (
    SELECT DISTINCT f.encounter_num, f.instance_num, substr(f.concept_cd, 9) AS icd_code
    FROM observation_fact f
    WHERE f.encounter_num IN (SELECT encounter_num FROM study_cohort)
      AND f.concept_cd LIKE 'ICD10GM:%' AND f.provider_id = '@' AND f.modifier_cd = '@'
) a
