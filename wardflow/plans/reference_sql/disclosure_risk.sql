-- cohort
SELECT altersgruppe, geschlecht, plz_kurz, count(DISTINCT patient_num) AS n_patients, count(DISTINCT encounter_num) AS n_cases
FROM ({encounter_demographics}) d
GROUP BY ALL HAVING count(DISTINCT patient_num) < 5
