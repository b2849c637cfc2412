-- Title case of every distinct directory state and district name.
WITH vals AS (
  SELECT DISTINCT 'statename' AS field, statename AS value FROM pincode_directory WHERE statename IS NOT NULL
  UNION
  SELECT DISTINCT 'district' AS field, district AS value FROM pincode_directory WHERE district IS NOT NULL
)
SELECT field, value,
  CASE WHEN trim(value) = '' THEN ''
       ELSE array_to_string(list_transform(string_split_regex(trim(value), '\s+'),
                                           lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS title
FROM vals
