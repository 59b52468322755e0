-- cohort
SELECT c.encounter_num, c.patient_num,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:ISOLATION:ISO' THEN 'Isolation' WHEN '$REGISTRY:ISOLATION:RISO' THEN 'Umkehrisolation' WHEN '$REGISTRY:ISOLATION:ISO:NEG' THEN 'keine Isolation' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:ISOLATION:%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS isolation_status,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:ISOREASON:U80' THEN 'multiresistenter Keim' WHEN '$REGISTRY:ISOREASON:A09.9' THEN 'Gastroenteritis' WHEN '$REGISTRY:ISOREASON:A16.9' THEN 'Tuberkulose' WHEN '$REGISTRY:ISOREASON:G03.9' THEN 'Meningitis' WHEN '$REGISTRY:ISOREASON:OTH' THEN 'Andere' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:ISOREASON:%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS isolation_grund,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:PATHOGENE:AMRO:NEG' THEN 'keine MRE' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:PATHOGENE:AMRO%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS keime,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:PATHOGENE:MRSA' THEN 'MRSA' WHEN '$REGISTRY:PATHOGENE:MRSA:CONF' THEN 'MRSA' WHEN '$REGISTRY:PATHOGENE:MRSA:PB' THEN 'MRSA' WHEN '$REGISTRY:PATHOGENE:MRSA:SUSP' THEN 'V.a. MRSA' WHEN '$REGISTRY:PATHOGENE:MRSA:NEG' THEN 'Kein MRSA' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:PATHOGENE:MRSA%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS keime_mrsa,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:PATHOGENE:3MRGN' THEN '3MRGN' WHEN '$REGISTRY:PATHOGENE:3MRGN:CONF' THEN '3MRGN' WHEN '$REGISTRY:PATHOGENE:3MRGN:PB' THEN '3MRGN' WHEN '$REGISTRY:PATHOGENE:3MRGN:SUSP' THEN 'V.a. 3MRGN' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:PATHOGENE:3MRGN%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS keime_3mrgn,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:PATHOGENE:4MRGN:CONF' THEN '4MRGN' WHEN '$REGISTRY:PATHOGENE:4MRGN:PB' THEN '4MRGN' WHEN '$REGISTRY:PATHOGENE:4MRGN:SUSP' THEN 'V.a. 4MRGN' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:PATHOGENE:4MRGN%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS keime_4mrgn,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:PATHOGENE:VRE' THEN 'VRE' WHEN '$REGISTRY:PATHOGENE:VRE:CONF' THEN 'VRE' WHEN '$REGISTRY:PATHOGENE:VRE:PB' THEN 'VRE' WHEN '$REGISTRY:PATHOGENE:VRE:SUSP' THEN 'V.a. VRE' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:PATHOGENE:VRE%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS keime_vre,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:PATHOGENE:OTH' THEN 'Andere MRE' WHEN '$REGISTRY:PATHOGENE:OTH:CONF' THEN 'Andere MRE' WHEN '$REGISTRY:PATHOGENE:OTH:PB' THEN 'Andere MRE' WHEN '$REGISTRY:PATHOGENE:OTH:SUSP' THEN 'V.a. Andere MRE' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:PATHOGENE:OTH%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS keime_andere
FROM study_cohort c
