-- cohort
SELECT * FROM (
    SELECT a.encounter_num, a.fab_fachabteilung,
           (SELECT s.start_date FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'P21:DEP%' AND s.provider_id = 'P21'
             ORDER BY s.start_date DESC NULLS LAST LIMIT 1) AS fab_aufnahmedatum,
           (SELECT s.end_date FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'P21:DEP%' AND s.provider_id = 'P21'
             ORDER BY s.start_date DESC NULLS LAST, s.end_date DESC NULLS LAST LIMIT 1) AS fab_entlassungsdatum,
           (SELECT CASE WHEN substr(s.concept_cd, 9) = 'CC' THEN 'Y' ELSE 'N' END AS v FROM observation_fact s
             WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
               AND s.concept_cd LIKE 'P21:DEP%' AND s.provider_id = 'P21'
             ORDER BY s.start_date DESC NULLS LAST, v DESC LIMIT 1) AS intensivbett
    FROM (
        SELECT f.encounter_num, f.instance_num, f.tval_char AS fab_fachabteilung
        FROM observation_fact f
        JOIN study_cohort c ON c.encounter_num = f.encounter_num
        WHERE f.concept_cd LIKE 'P21:DEP%' AND f.provider_id = 'P21' AND f.modifier_cd = '@'
    ) a
) stays
WHERE fab_aufnahmedatum IS NOT NULL
