-- cohort
SELECT encounter_num,
       array_to_string(list_sort(list_distinct(list(level))), ',') AS levels,
       count(*) AS n_matches
FROM consent_hits
GROUP BY encounter_num
