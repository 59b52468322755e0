-- cohort
, p AS ({encounter_presentation})
SELECT triagesystem, triage, count(*) AS n_cases,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY triagesystem, triage
