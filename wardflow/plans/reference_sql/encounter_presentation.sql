-- cohort
SELECT c.encounter_num, c.patient_num,
       (SELECT CASE substr(f.concept_cd, 16)
                   WHEN 'VAP' THEN 'Vertragsarzt/Praxis'
                   WHEN 'KVNPIK' THEN 'KV-Notfallpraxis am Krankenhaus'
                   WHEN 'KVNDAK' THEN 'KV-Notdienst ausserhalb des Krankenhauses'
                   WHEN 'RD' THEN 'Rettungsdienst'
                   WHEN 'NA' THEN 'Notarzt'
                   WHEN 'KLINV' THEN 'Klinik/Verlegung'
                   WHEN 'NPHYS' THEN 'Zuweisung nicht durch Arzt'
                   WHEN 'OTH' THEN 'Andere'
                   ELSE substr(f.concept_cd, 16) END AS v
          FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:REFERRAL%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS zuweisung,
       (SELECT CASE f.concept_cd
                   WHEN '$REGISTRY:TRANSPORT:1' THEN 'KTW'
                   WHEN '$REGISTRY:TRANSPORT:2' THEN 'RTW'
                   WHEN '$REGISTRY:TRANSPORT:3' THEN 'NAW/NEF/ITW'
                   WHEN '$REGISTRY:TRANSPORT:4' THEN 'RTH/ITH'
                   WHEN '$REGISTRY:TRANSPORT:NA' THEN 'Ohne'
                   WHEN '$REGISTRY:TRANSPORT:OTH' THEN 'Andere'
                   ELSE f.concept_cd END AS v
          FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd LIKE '$REGISTRY:TRANSPORT%' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS transport,
       (SELECT CASE
                   WHEN f.concept_cd IN ('75322-8:UNK', 'CEDIS30:UNK') THEN '999'
                   WHEN f.concept_cd LIKE '75322-8%' THEN substr(f.concept_cd, 8)
                   ELSE substr(f.concept_cd, 9) END AS v
          FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.modifier_cd = '@'
           AND (f.concept_cd LIKE 'CEDIS%' OR f.concept_cd LIKE '75322-8%')
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS cedis,
       (SELECT f.tval_char FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = '$REGISTRY:COMPLAINT' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, f.tval_char DESC NULLS LAST LIMIT 1) AS cedis_text,
       (SELECT f.nval_num FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = '$REGISTRY:SYMPTOMDURATION' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, f.nval_num DESC NULLS LAST LIMIT 1) AS symptom_dauer,
       (SELECT CASE
                   WHEN f.concept_cd LIKE 'MTS:%' OR f.concept_cd LIKE 'ESI:%' THEN substr(f.concept_cd, 5)
                   WHEN f.concept_cd LIKE '$REGISTRY:ASSESSMENT%' THEN substr(f.concept_cd, 18)
                   ELSE f.concept_cd END AS v
          FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.modifier_cd = '@'
           AND (f.concept_cd LIKE 'MTS%' OR f.concept_cd LIKE 'ESI%' OR f.concept_cd LIKE '$REGISTRY:ASSESSMENT%')
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS triage,
       (SELECT CASE
                   WHEN f.concept_cd LIKE 'MTS:%' THEN 'MTS'
                   WHEN f.concept_cd LIKE 'ESI:%' THEN 'ESI'
                   WHEN f.concept_cd = '$REGISTRY:ASSESSMENT' THEN 'Anderes'
                   ELSE f.concept_cd END AS v
          FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.modifier_cd = '@'
           AND (f.concept_cd LIKE 'MTS%' OR f.concept_cd LIKE 'ESI%' OR f.concept_cd LIKE '$REGISTRY:ASSESSMENT%')
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS triagesystem
FROM study_cohort c
