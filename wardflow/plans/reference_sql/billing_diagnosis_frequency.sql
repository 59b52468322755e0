-- cohort
, b AS ({billing_diagnoses}),
g AS (
    SELECT icd_code, count(DISTINCT encounter_num) AS n_cases, count(*) AS n_rows,
           count(*) FILTER (WHERE "zugehörige_hd" IS NOT NULL AND "zugehörige_hd" <> '') AS n_secondary
    FROM b GROUP BY icd_code
)
SELECT CAST(row_number() OVER (ORDER BY n_cases DESC, icd_code ASC) AS INTEGER) AS rank,
       icd_code, n_cases, n_rows, n_secondary
FROM g ORDER BY n_cases DESC, icd_code ASC LIMIT 20
