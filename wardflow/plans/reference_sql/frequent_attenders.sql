WITH cases AS (
    SELECT DISTINCT f.encounter_num, f.patient_num, v.start_date
    FROM (SELECT DISTINCT encounter_num, patient_num FROM observation_fact) f
    JOIN visit_dimension v ON v.encounter_num = f.encounter_num
    JOIN patient_dimension p ON p.patient_num = f.patient_num
),
per AS (
    SELECT patient_num, count(DISTINCT encounter_num) AS n_visits,
           min(start_date) AS first_admission, max(start_date) AS last_admission
    FROM cases GROUP BY patient_num
)
SELECT CAST(row_number() OVER (ORDER BY n_visits DESC, patient_num ASC) AS INTEGER) AS rank,
       patient_num, n_visits, first_admission, last_admission
FROM per
ORDER BY n_visits DESC, patient_num ASC
LIMIT 100
