-- cohort
, e AS ({emergency_diagnoses}),
g AS (
    SELECT icd_code, count(DISTINCT encounter_num) AS n_cases, count(*) AS n_rows,
           count(*) FILTER (WHERE diagnose_fuehrend = 'f') AS n_leading
    FROM e GROUP BY icd_code
)
SELECT CAST(row_number() OVER (ORDER BY n_cases DESC, icd_code ASC) AS INTEGER) AS rank,
       icd_code, n_cases, n_rows, n_leading
FROM g ORDER BY n_cases DESC, icd_code ASC LIMIT 20
