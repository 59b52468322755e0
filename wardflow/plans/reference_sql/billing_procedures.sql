-- cohort
SELECT a.encounter_num, a.ops_code,
       (SELECT s.start_date FROM observation_fact s
         WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
           AND s.concept_cd LIKE 'OPS%' AND s.provider_id = 'P21'
         ORDER BY s.start_date DESC NULLS LAST LIMIT 1) AS ops_datum,
       (SELECT s.nval_num FROM observation_fact s
         WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
           AND s.concept_cd LIKE 'OPS%' AND s.provider_id = 'P21' AND s.modifier_cd = 'cdVersion'
         ORDER BY s.start_date DESC NULLS LAST, s.nval_num DESC NULLS LAST LIMIT 1) AS ops_version,
       (SELECT s.tval_char FROM observation_fact s
         WHERE s.encounter_num = a.encounter_num AND s.instance_num = a.instance_num
           AND s.concept_cd LIKE 'OPS:%' AND s.provider_id = 'P21' AND s.modifier_cd = 'localisation'
           AND substr(s.concept_cd, 5) = a.ops_code
         ORDER BY s.start_date DESC NULLS LAST, s.tval_char DESC NULLS LAST LIMIT 1) AS ops_lokalisation
FROM (
    SELECT f.encounter_num, f.instance_num, substr(f.concept_cd, 5) AS ops_code
    FROM observation_fact f
    JOIN study_cohort c ON c.encounter_num = f.encounter_num
    WHERE f.concept_cd LIKE 'OPS%' AND f.provider_id = 'P21' AND f.modifier_cd = '@'
) a
