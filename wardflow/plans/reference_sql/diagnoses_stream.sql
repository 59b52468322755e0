SELECT encounter_num, provider_id, instance_num, substr(concept_cd, 9) AS icd_code,
  coalesce(list_sort(list(DISTINCT modifier_cd) FILTER (modifier_cd <> '@')), []) AS modifiers,
  max(tval_char) FILTER (modifier_cd = 'diagType') AS diagnosis_type,
  max(tval_char) FILTER (modifier_cd = 'certainty') AS certainty,
  max(tval_char) FILTER (modifier_cd = 'localisation') AS localisation,
  max(import_date) AS last_import
FROM observation_fact
WHERE concept_cd LIKE 'ICD10GM:%'
GROUP BY encounter_num, provider_id, instance_num, concept_cd
HAVING bool_or(modifier_cd = '@')
