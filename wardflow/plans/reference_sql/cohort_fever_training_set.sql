-- cohort
SELECT f.encounter_num, f.nval_num AS temperature_celsius, CASE WHEN f.nval_num >= 38 THEN 1 ELSE 0 END AS has_fever
FROM observation_fact f
WHERE f.concept_cd = 'LOINC:8329-5' AND f.nval_num IS NOT NULL AND f.units_cd IN ('Cel', 'C', 'Celsius')
  AND f.encounter_num IN (SELECT encounter_num FROM study_cohort)
