-- cohort
, d AS ({encounter_demographics}),
p AS ({encounter_presentation}),
k AS ({encounter_course}),
w AS (
    SELECT p.triagesystem, p.triage,
           (epoch_us(k.start_arztkontakt_ts) - epoch_us(d.aufnahme_ts)) / 60000000.0 AS wait
    FROM d
    JOIN p ON p.encounter_num = d.encounter_num AND p.patient_num = d.patient_num
    JOIN k ON k.encounter_num = d.encounter_num AND k.patient_num = d.patient_num
    WHERE d.aufnahme_ts IS NOT NULL AND k.start_arztkontakt_ts IS NOT NULL
)
SELECT triagesystem, triage, count(*) AS n_cases, CAST(median(wait) AS DOUBLE) AS median_wait,
       CAST(avg(wait) AS DOUBLE) AS mean_wait, CAST(max(wait) AS DOUBLE) AS max_wait
FROM w GROUP BY triagesystem, triage
