-- cohort
, k AS ({encounter_course})
SELECT verbleib, count(*) AS n_cases, count(start_therapie_ts) AS n_with_therapy,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY verbleib
