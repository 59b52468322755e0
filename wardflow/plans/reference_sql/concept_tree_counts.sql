WITH codes AS (SELECT DISTINCT concept_cd FROM observation_fact),
nodes AS (
  SELECT concept_cd, concept_cd AS node FROM codes
  UNION
  SELECT concept_cd, substr(concept_cd, 1, i - 1) FROM codes, range(2, 200) t(i)
  WHERE i <= length(concept_cd) AND substr(concept_cd, i, 1) IN (':', '.')
)
SELECT node, count(DISTINCT concept_cd) AS n_codes, count(*) AS n_facts,
  count(DISTINCT encounter_num) AS n_encounters, count(DISTINCT patient_num) AS n_patients
FROM observation_fact JOIN nodes USING (concept_cd)
GROUP BY node
