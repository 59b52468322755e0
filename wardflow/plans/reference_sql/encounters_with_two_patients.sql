WITH per_pair AS (
    SELECT encounter_num, patient_num, count(*) AS n FROM observation_fact GROUP BY encounter_num, patient_num
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY encounter_num ORDER BY n DESC, patient_num ASC) AS rn FROM per_pair
)
SELECT encounter_num, count(*) AS n_patients, list_sort(list(patient_num)) AS patient_nums,
       sum(n) AS n_facts, sum(n) FILTER (WHERE rn > 1) AS n_facts_minor
FROM ranked
GROUP BY encounter_num
HAVING count(*) >= 2
