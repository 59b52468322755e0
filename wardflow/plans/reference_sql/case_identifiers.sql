-- cohort
SELECT encounter_num, level, ide, ide_source FROM case_ids
