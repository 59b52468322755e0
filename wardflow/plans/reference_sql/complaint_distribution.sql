-- cohort
, p AS ({encounter_presentation}),
g AS (SELECT cedis, count(*) AS n_cases, count(cedis_text) AS n_with_text FROM p GROUP BY cedis)
SELECT cedis, n_cases, n_with_text, CAST(dense_rank() OVER (ORDER BY n_cases DESC) AS INTEGER) AS rank FROM g
