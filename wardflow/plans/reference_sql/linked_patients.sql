WITH RECURSIVE cases AS (SELECT DISTINCT encounter_num, patient_num FROM observation_fact),
names AS (SELECT DISTINCT patient_ide, patient_num FROM patient_mapping),
links AS (
  SELECT a.patient_num AS a, b.patient_num AS b FROM cases a JOIN cases b USING (encounter_num)
  UNION SELECT a.patient_num, b.patient_num FROM names a JOIN names b USING (patient_ide)
  UNION SELECT patient_num, patient_num FROM patient_dimension
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
grouped AS (SELECT a AS patient_num, min(b) AS group_num FROM reached GROUP BY a)
SELECT patient_num, group_num, count(*) OVER (PARTITION BY group_num) AS group_size,
  (SELECT count(DISTINCT encounter_num) FROM cases JOIN grouped i USING (patient_num) WHERE i.group_num = o.group_num) AS n_encounters
FROM grouped o
