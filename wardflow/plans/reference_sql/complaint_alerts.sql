WITH cases AS (
  SELECT DISTINCT f.encounter_num, date_trunc('week', v.start_date)::DATE AS week,
    CASE WHEN regexp_extract(concept_cd, '[^:]*$') = 'UNK' THEN '999' ELSE regexp_extract(concept_cd, '[^:]*$') END AS complaint
  FROM observation_fact f JOIN visit_dimension v USING (encounter_num)
  WHERE (concept_cd LIKE 'CEDIS%' OR concept_cd LIKE '75322-8%') AND modifier_cd = '@' AND concept_cd LIKE '%:%' AND concept_cd NOT LIKE '%:'
    AND v.start_date IS NOT NULL
), weekly AS (SELECT complaint, week, count(*) AS n_cases FROM cases GROUP BY ALL),
history AS (
  SELECT w.complaint, w.week, w.n_cases, avg(coalesce(p.n_cases, 0)) AS mean, stddev_samp(coalesce(p.n_cases, 0)) AS deviation
  FROM weekly w CROSS JOIN range(1, 9) k(back)
  LEFT JOIN weekly p ON p.complaint = w.complaint AND p.week = w.week - (7 * back)::INTEGER
  GROUP BY ALL
), begun AS (SELECT date_trunc('week', min(start_date))::DATE + 56 AS week FROM visit_dimension)
SELECT complaint, h.week, n_cases, CASE WHEN h.week >= b.week THEN mean END AS expected,
  h.week >= b.week AND n_cases > mean + 2 * deviation + 1e-9 AS alert
FROM history h CROSS JOIN begun b
