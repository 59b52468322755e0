SELECT encounter_num, concept_cd, modifier_cd, provider_id, start_date, instance_num, nval_num, tval_char,
       units_cd, n_facts
FROM (
    SELECT *, count(*) OVER (PARTITION BY encounter_num, concept_cd, modifier_cd, provider_id) AS n_facts,
           row_number() OVER (PARTITION BY encounter_num, concept_cd, modifier_cd, provider_id
                              ORDER BY start_date DESC NULLS LAST, instance_num DESC NULLS LAST,
                                       nval_num DESC NULLS LAST, tval_char DESC NULLS LAST,
                                       units_cd DESC NULLS LAST) AS rn
    FROM observation_fact
) ranked
WHERE rn = 1
