-- cohort
, o AS ({billing_procedures})
SELECT ops_code, count(DISTINCT encounter_num) AS n_cases, count(*) AS n_rows,
       min(ops_datum) AS first_date, max(ops_datum) AS last_date
FROM o GROUP BY ops_code
