-- Every distinct raw state and district value with the strict and loose garbage tests.
WITH vals AS (
  SELECT 'state' AS field, address_stateOrRegion AS value FROM facilities
  UNION ALL
  SELECT 'district' AS field, address_city AS value FROM facilities
), counted AS (
  SELECT field, value, count(*) AS n_rows FROM vals GROUP BY field, value
), stripped AS (
  SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v FROM counted
)
SELECT field, value, n_rows,
  (value IS NULL OR v = '' OR starts_with(v, '{') OR contains(v, '[') OR contains(v, ']') OR contains(v, '"')
   OR lower(v) IN ('na', 'n.a.', 'n/a', 'none', 'nil', '-', 'null')
   OR regexp_full_match(replace(v, '-', ''), '[0-9]+')) AS strict_garbage,
  (value IS NULL OR value = '' OR lower(value) = 'null' OR starts_with(value, '{') OR contains(value, '"')
   OR contains(value, '[') OR contains(value, ']') OR regexp_full_match(value, '[0-9]+')
   OR regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS loose_garbage
FROM stripped
