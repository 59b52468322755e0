-- cohort
SELECT patient_num, count(DISTINCT encounter_num) AS n_encounters,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission,
       min(age_in_years) AS min_age, max(age_in_years) AS max_age
FROM study_cohort GROUP BY patient_num
