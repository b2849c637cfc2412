-- One state and district per postcode, preferring names that pass the strict test.
WITH flagged AS (
  SELECT *,
    (statename IS NULL OR trim(statename) = '' OR starts_with(trim(statename), '{') OR contains(statename, '[')
     OR contains(statename, ']') OR contains(statename, '"')
     OR lower(trim(statename)) IN ('na', 'n.a.', 'n/a', 'none', 'nil', '-', 'null')
     OR regexp_full_match(replace(trim(statename), '-', ''), '[0-9]+')
     OR district IS NULL OR trim(district) = '' OR starts_with(trim(district), '{') OR contains(district, '[')
     OR contains(district, ']') OR contains(district, '"')
     OR lower(trim(district)) IN ('na', 'n.a.', 'n/a', 'none', 'nil', '-', 'null')
     OR regexp_full_match(replace(trim(district), '-', ''), '[0-9]+')) AS is_garbage
  FROM pincode_directory
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pincode
                               ORDER BY is_garbage, statename NULLS FIRST, district NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY pincode) AS n_rows
  FROM flagged
), variants AS (
  SELECT pincode, count(*) AS n_variants FROM (SELECT DISTINCT pincode, statename, district FROM pincode_directory)
  GROUP BY pincode
)
SELECT r.pincode, r.statename, r.district, r.n_rows, v.n_variants
FROM ranked r JOIN variants v USING (pincode)
WHERE r.rn = 1
