SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
       count(*) AS n_readings,
       count(*) FILTER (WHERE nval_num >= 38) AS n_fever,
       CAST(count(*) FILTER (WHERE nval_num >= 38) AS DOUBLE) / count(*) AS fever_rate,
       count(DISTINCT encounter_num) AS n_encounters
FROM observation_fact
WHERE concept_cd = 'LOINC:8329-5' AND nval_num IS NOT NULL AND units_cd IN ('Cel', 'C', 'Celsius')
  AND start_date IS NOT NULL
GROUP BY 1
