-- cohort
SELECT c.encounter_num, c.patient_num,
       (SELECT CASE f.concept_cd WHEN '$REGISTRY:TRANSFER:1' THEN 'Aufnahme in Funktionsbereich' WHEN '$REGISTRY:TRANSFER:2' THEN 'Verlegung extern in Funktionsbereich' WHEN '$REGISTRY:TRANSFER:3' THEN 'Aufnahme auf Ueberwachungsstation' WHEN '$REGISTRY:TRANSFER:4' THEN 'Verlegung extern auf Ueberwachungsstation' WHEN '$REGISTRY:TRANSFER:5' THEN 'Aufnahme auf Normalstation' WHEN '$REGISTRY:TRANSFER:6' THEN 'Verlegung extern auf Normalstation' WHEN '$REGISTRY:DISCHARGE:1' THEN 'Tod' WHEN '$REGISTRY:DISCHARGE:2' THEN 'Entlassung gegen aerztlichen Rat' WHEN '$REGISTRY:DISCHARGE:3' THEN 'Behandlung durch Pat. abgebrochen' WHEN '$REGISTRY:DISCHARGE:4' THEN 'Entlassung nach Hause' WHEN '$REGISTRY:DISCHARGE:5' THEN 'Entlassung zu weiterbehandelnden Arzt' WHEN '$REGISTRY:DISCHARGE:6' THEN 'kein Arztkontakt' WHEN '$REGISTRY:DISCHARGE:OTH' THEN 'Sonstige Entlassung' ELSE f.concept_cd END AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.modifier_cd = '@' AND ((f.concept_cd LIKE '%TRANSFER%' AND f.concept_cd <> '$REGISTRY:TRANSFER:ZeitpunktVerlegung') OR f.concept_cd LIKE '%DISCHARGE%')
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS verbleib,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND (f.concept_cd LIKE 'MTS%' OR f.concept_cd LIKE 'ESI%' OR f.concept_cd = '$REGISTRY:ASSESSMENT') AND f.modifier_cd = 'effectiveTimeLow'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS triage_ts,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd IN ('$REGISTRY:PHYSENCOUNTER', '$REGISTRY:ZeitpunktErsterArztkontakt') AND f.modifier_cd = 'timeLow'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS start_arztkontakt_ts,
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd IN ('$REGISTRY:STARTTHERAPY', '$REGISTRY:ZeitpunktTherapiebeginn') AND f.modifier_cd = 'effectiveTimeLow'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS start_therapie_ts
FROM study_cohort c
