WITH cases AS (
  SELECT DISTINCT f.encounter_num, f.patient_num, v.start_date, v.end_date
  FROM observation_fact f JOIN visit_dimension v USING (encounter_num) JOIN patient_dimension p ON p.patient_num = f.patient_num
), earlier AS (
  SELECT c.encounter_num, c.patient_num, e.encounter_num AS previous_encounter_num, epoch_us(c.start_date) - epoch_us(e.end_date) AS gap,
    row_number() OVER (PARTITION BY c.encounter_num, c.patient_num ORDER BY e.end_date DESC, e.encounter_num DESC) AS place
  FROM cases c JOIN cases e ON e.patient_num = c.patient_num AND e.encounter_num <> c.encounter_num AND e.end_date <= c.start_date
)
SELECT encounter_num, patient_num, previous_encounter_num, gap / 3.6e9 AS hours_since_discharge
FROM earlier WHERE place = 1 AND gap <= 72 * 3600000000
