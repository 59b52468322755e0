-- cohort
, s1 AS (SELECT * FROM cohort_base b WHERE NOT EXISTS (SELECT 1 FROM consent_hits h WHERE h.encounter_num = b.encounter_num)),
s2 AS (SELECT * FROM s1 WHERE age_in_years IS NULL OR age_in_years >= 18),
s3 AS (SELECT * FROM s2 b WHERE EXISTS (SELECT 1 FROM observation_fact f WHERE f.encounter_num = b.encounter_num
          AND f.concept_cd LIKE 'ICD10GM:%' AND f.provider_id = '@' AND f.modifier_cd = '@')),
s4 AS (SELECT * FROM s3 b WHERE EXISTS (SELECT 1 FROM observation_fact f WHERE f.encounter_num = b.encounter_num
          AND f.modifier_cd = '@' AND (f.concept_cd LIKE 'CEDIS%' OR f.concept_cd LIKE '75322-8%')))
SELECT (SELECT count(DISTINCT encounter_num) FROM cohort_base) AS total_$registry_cases,
       (SELECT count(DISTINCT encounter_num) FROM cohort_base WHERE p21_aufnahmedatum IS NOT NULL) AS total_p21_cases,
       (SELECT count(DISTINCT encounter_num) FROM s1) AS valid_$registry_cases,
       (SELECT count(DISTINCT encounter_num) FROM s1 WHERE p21_aufnahmedatum IS NOT NULL) AS valid_p21_cases,
       (SELECT count(DISTINCT encounter_num) FROM s2) AS filtered_$registry_cases_age,
       (SELECT count(DISTINCT encounter_num) FROM s2 WHERE p21_aufnahmedatum IS NOT NULL) AS filtered_p21_cases_age,
       (SELECT count(DISTINCT encounter_num) FROM s3) AS filtered_$registry_cases_diagnoses,
       (SELECT count(DISTINCT encounter_num) FROM s3 WHERE p21_aufnahmedatum IS NOT NULL) AS filtered_p21_cases_diagnoses,
       (SELECT count(DISTINCT encounter_num) FROM s4) AS filtered_$registry_cases_cedis,
       (SELECT count(DISTINCT encounter_num) FROM s4 WHERE p21_aufnahmedatum IS NOT NULL) AS filtered_p21_cases_cedis,
       (SELECT count(DISTINCT encounter_num) FROM study_cohort) AS filtered_$registry_cases_cedis_icd
