-- cohort
SELECT * FROM study_cohort
