WITH having_it AS (
  SELECT DISTINCT patient_num, substr(concept_cd, 9, 3) AS category
  FROM observation_fact
  WHERE concept_cd LIKE 'ICD10GM:_%' AND modifier_cd = '@'
),
single AS (SELECT category, count(*) AS n FROM having_it GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, any_value(sa.n) AS n_a, any_value(sb.n) AS n_b, count(*) AS n_both,
  count(*)::DOUBLE * (SELECT count(DISTINCT patient_num) FROM having_it) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM having_it a JOIN having_it b ON a.patient_num = b.patient_num AND a.category < b.category
JOIN single sa ON sa.category = a.category JOIN single sb ON sb.category = b.category
GROUP BY a.category, b.category
