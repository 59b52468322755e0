-- cohort
, d AS ({encounter_demographics})
SELECT altersgruppe, geschlecht, count(*) AS n_cases FROM d GROUP BY altersgruppe, geschlecht
