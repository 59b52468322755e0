SELECT concept_cd, provider_id, modifier_cd, count(*) AS n_facts, count(DISTINCT encounter_num) AS n_encounters,
       count(nval_num) AS n_numeric, count(tval_char) AS n_text,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM observation_fact
GROUP BY concept_cd, provider_id, modifier_cd
