WITH per AS (
    SELECT encounter_num, count(*) AS n_facts, count(DISTINCT concept_cd) AS n_concepts,
           min(start_date) AS first_start, max(start_date) AS last_start
    FROM observation_fact GROUP BY encounter_num
)
SELECT CAST(row_number() OVER (ORDER BY n_facts DESC, encounter_num ASC) AS INTEGER) AS rank,
       encounter_num, n_facts, CAST(n_facts AS DOUBLE) / (SELECT count(*) FROM observation_fact) AS share,
       n_concepts, first_start, last_start,
       encounter_num IN (SELECT encounter_num FROM visit_dimension) AS in_visits
FROM per
ORDER BY n_facts DESC, encounter_num ASC
LIMIT 20
