visits_w AS (
    SELECT encounter_num, start_date, end_date
    FROM visit_dimension
    WHERE start_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
),
cohort_base AS (
    SELECT pr.encounter_num,
           pr.patient_num,
           CAST(date_part('year', age(v.start_date, pd.birth_date)) AS INTEGER) AS age_in_years,
           pd.sex_cd AS gender,
           v.start_date AS admission_date,
           v.end_date AS discharge_date,
           (SELECT max(f.start_date) FROM observation_fact f
             WHERE f.encounter_num = pr.encounter_num
               AND f.concept_cd LIKE 'P21:ADMR%' AND f.provider_id = 'P21') AS p21_aufnahmedatum
    FROM (SELECT DISTINCT encounter_num, patient_num FROM observation_fact) pr
    JOIN visits_w v ON v.encounter_num = pr.encounter_num
    JOIN patient_dimension pd ON pd.patient_num = pr.patient_num
),
case_ids AS (
    SELECT encounter_num, level, ide, min(ide_source) AS ide_source
    FROM (
        SELECT b.encounter_num, 'PAT' AS level, m.patient_ide AS ide, m.patient_ide_source AS ide_source
        FROM cohort_base b JOIN patient_mapping m ON m.patient_num = b.patient_num
        UNION ALL
        SELECT m.encounter_num, 'ENC', m.encounter_ide, m.encounter_ide_source
        FROM encounter_mapping m
        WHERE m.encounter_num IN (SELECT encounter_num FROM cohort_base)
        UNION ALL
        SELECT f.encounter_num, 'BIL', f.tval_char, NULL
        FROM observation_fact f
        WHERE f.concept_cd LIKE '$REGISTRY:Fall%' AND f.tval_char IS NOT NULL
          AND f.encounter_num IN (SELECT encounter_num FROM cohort_base)
    ) ids
    GROUP BY encounter_num, level, ide
),
consent_hits AS (
    SELECT DISTINCT i.encounter_num, i.level, i.ide
    FROM case_ids i
    JOIN optinout_patients o ON o.pat_ref = i.level AND o.pat_psn = i.ide
    WHERE (o.study_id = '$REGISTRY' AND o.optinout = 'O') OR (o.study_id = 'CERT' AND o.optinout = 'I')
),
study_cohort AS (
    SELECT b.*
    FROM cohort_base b
    WHERE NOT EXISTS (SELECT 1 FROM consent_hits h WHERE h.encounter_num = b.encounter_num)
      AND (b.age_in_years IS NULL OR b.age_in_years >= 18)
      AND EXISTS (SELECT 1 FROM observation_fact f
                   WHERE f.encounter_num = b.encounter_num AND f.concept_cd LIKE 'ICD10GM:%'
                     AND f.provider_id = '@' AND f.modifier_cd = '@')
      AND EXISTS (SELECT 1 FROM observation_fact f
                   WHERE f.encounter_num = b.encounter_num AND f.modifier_cd = '@'
                     AND (f.concept_cd LIKE 'CEDIS%' OR f.concept_cd LIKE '75322-8%'))
      AND EXISTS (SELECT 1 FROM observation_fact f
                   WHERE f.encounter_num = b.encounter_num AND f.provider_id = '@'
                     AND ((f.modifier_cd = '@' AND f.concept_cd IN (
                            'CEDIS:003', 'CEDIS:004', 'CEDIS:005', 'CEDIS:006', 'CEDIS:007', 'CEDIS:008',
                            'CEDIS:054', 'CEDIS:107', 'CEDIS:151', 'CEDIS:251', 'CEDIS:257', 'CEDIS:352',
                            'CEDIS:403', 'CEDIS:404', 'CEDIS:504', 'CEDIS:651', 'CEDIS:866', 'CEDIS:999'))
                          OR f.concept_cd IN ('ICD10GM:I10.01', 'ICD10GM:I10.91', 'ICD10GM:I11.01',
                                              'ICD10GM:I11.91', 'ICD10GM:R03.0')))
)
