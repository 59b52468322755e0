-- cohort
SELECT c.encounter_num, c.patient_num,
       (SELECT CASE f.concept_cd WHEN 'LOINC:26436-6' THEN 'Labor durchgefuehrt' WHEN 'LOINC:26436-6:NEG' THEN 'Labor nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:26436-6%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS labor,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:26436-6%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS labor_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:18767-4' THEN 'BGA durchgefuehrt' WHEN 'LOINC:18767-4:NEG' THEN 'BGA nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:18767-4%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS bga,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:18767-4%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS bga_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:50556-0' THEN 'Urinschnelltest durchgefuehrt' WHEN 'LOINC:50556-0:NEG' THEN 'Urinschnelltest nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:50556-0%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS urinschnelltest,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:50556-0%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS urinschnelltest_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:34534-8' THEN 'EKG durchgefuehrt' WHEN 'LOINC:34534-8:NEG' THEN 'EKG nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:34534-8%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS ekg,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:34534-8%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS ekg_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:25061-3' THEN 'Sonographie durchgefuehrt' WHEN 'LOINC:25061-3:NEG' THEN 'Sonographie nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:25061-3%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS sonographie,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:25061-3%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS sonographie_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:42148-7' THEN 'Echokardiographie durchgefuehrt' WHEN 'LOINC:42148-7:NEG' THEN 'Echokardiographie nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:42148-7%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS echo,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:42148-7%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS echo_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:24725-4' THEN 'cCT durchgefuehrt' WHEN 'LOINC:24725-4:NEG' THEN 'cCT nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:24725-4%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS cct,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:24725-4%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS cct_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:25045-6' THEN 'CT durchgefuehrt' WHEN 'LOINC:25045-6:NEG' THEN 'CT nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:25045-6%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS ct,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:25045-6%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS ct_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:46305-9' THEN 'Traumascan durchgefuehrt' WHEN 'LOINC:46305-9:NEG' THEN 'Traumascan nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:46305-9%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS traumascan,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:46305-9%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS traumascan_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:38008-9' THEN 'Roengten Wirbelsaeule durchgefuehrt' WHEN 'LOINC:38008-9:NEG' THEN 'Roengten Wirbelsaeule nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:38008-9%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roengten_wirbelsaeule,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:38008-9%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roengten_wirbelsaeule_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:30745-4' THEN 'Roengten Thorax durchgefuehrt' WHEN 'LOINC:30745-4:NEG' THEN 'Roengten Thorax nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:30745-4%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_thorax,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:30745-4%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_thorax_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:28561-9' THEN 'Roengten Becken durchgefuehrt' WHEN 'LOINC:28561-9:NEG' THEN 'Roengten Becken nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:28561-9%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_becken,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:28561-9%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_becken_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:37637-6' THEN 'Roengten Extremität durchgefuehrt' WHEN 'LOINC:37637-6:NEG' THEN 'Roengten Extremität nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:37637-6%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_extremitaet,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:37637-6%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_extremitaet_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:43468-8' THEN 'Roengten sonstiges durchgefuehrt' WHEN 'LOINC:43468-8:NEG' THEN 'Roengten sonstiges nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:43468-8%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_sonstiges,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:43468-8%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS roentgen_sonstiges_ts,
       (SELECT CASE f.concept_cd WHEN 'LOINC:25056-3' THEN 'mrt durchgefuehrt' WHEN 'LOINC:25056-3:NEG' THEN 'mrt nicht durchgefuehrt' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:25056-3%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS mrt,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE 'LOINC:25056-3%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS mrt_ts
FROM study_cohort c
