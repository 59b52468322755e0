SELECT units_cd, count(*) AS n_facts, count(*) - count(nval_num) AS n_null_value,
       min(nval_num) AS min_value, max(nval_num) AS max_value,
       coalesce(units_cd IN ('Cel', 'C', 'Celsius'), false) AS accepted
FROM observation_fact
WHERE concept_cd = 'LOINC:8329-5'
GROUP BY units_cd
