-- Each facility row resolved to a canonical state and district from its address or its postcode.
WITH aliases(alias, canonical) AS (
  VALUES ('andhra pradesh', 'Andhra Pradesh'), ('arunachal pradesh', 'Arunachal Pradesh'), ('assam', 'Assam'),
         ('bihar', 'Bihar'), ('chhattisgarh', 'Chhattisgarh'), ('goa', 'Goa'), ('gujarat', 'Gujarat'),
         ('haryana', 'Haryana'), ('himachal pradesh', 'Himachal Pradesh'), ('jharkhand', 'Jharkhand'),
         ('karnataka', 'Karnataka'), ('kerala', 'Kerala'), ('madhya pradesh', 'Madhya Pradesh'),
         ('maharashtra', 'Maharashtra'), ('manipur', 'Manipur'), ('meghalaya', 'Meghalaya'), ('mizoram', 'Mizoram'),
         ('nagaland', 'Nagaland'), ('odisha', 'Odisha'), ('punjab', 'Punjab'), ('rajasthan', 'Rajasthan'),
         ('sikkim', 'Sikkim'), ('tamil nadu', 'Tamil Nadu'), ('telangana', 'Telangana'), ('tripura', 'Tripura'),
         ('uttar pradesh', 'Uttar Pradesh'), ('uttarakhand', 'Uttarakhand'), ('west bengal', 'West Bengal'),
         ('andaman and nicobar islands', 'Andaman and Nicobar Islands'), ('chandigarh', 'Chandigarh'),
         ('dadra and nagar haveli and daman and diu', 'Dadra and Nagar Haveli and Daman and Diu'),
         ('delhi', 'Delhi'), ('jammu and kashmir', 'Jammu and Kashmir'), ('ladakh', 'Ladakh'),
         ('lakshadweep', 'Lakshadweep'), ('puducherry', 'Puducherry'),
         ('orissa', 'Odisha'), ('tamilnadu', 'Tamil Nadu'), ('tamil nadu.', 'Tamil Nadu'), ('up', 'Uttar Pradesh'),
         ('u.p.', 'Uttar Pradesh'), ('uttaranchal', 'Uttarakhand'), ('pondicherry', 'Puducherry'),
         ('new delhi', 'Delhi'), ('nct of delhi', 'Delhi'), ('delhi ncr', 'Delhi'), ('j&k', 'Jammu and Kashmir'),
         ('jammu & kashmir', 'Jammu and Kashmir'), ('andaman & nicobar islands', 'Andaman and Nicobar Islands'),
         ('andaman and nicobar', 'Andaman and Nicobar Islands'), ('punjab region', 'Punjab'),
         ('the dadra and nagar haveli and daman and diu', 'Dadra and Nagar Haveli and Daman and Diu'),
         ('dadra and nagar haveli', 'Dadra and Nagar Haveli and Daman and Diu'),
         ('daman and diu', 'Dadra and Nagar Haveli and Daman and Diu')),
flagged AS (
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
), pins AS (
  SELECT pincode, statename AS pin_state, district AS pin_district FROM (
    SELECT *, row_number() OVER (PARTITION BY pincode
                                 ORDER BY is_garbage, statename NULLS FIRST, district NULLS FIRST) AS rn
    FROM flagged) WHERE rn = 1
), base AS (
  SELECT f.unique_id, f.address_stateOrRegion AS raw_state, f.address_city AS raw_district,
         f.address_zipOrPostcode AS postcode, p.pin_state, p.pin_district,
         a.canonical AS c, pa.canonical AS pin_c,
         trim(f.address_city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS city_v,
         trim(p.pin_state) AS ps_v, trim(p.pin_district) AS pd_v
  FROM facilities f
  LEFT JOIN pins p ON p.pincode = CASE WHEN regexp_full_match(trim(f.address_zipOrPostcode, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
                                       THEN TRY_CAST(trim(f.address_zipOrPostcode, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END
  LEFT JOIN aliases a ON lower(trim(f.address_stateOrRegion, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = a.alias
  LEFT JOIN aliases pa ON lower(trim(p.pin_state)) = pa.alias
), tested AS (
  SELECT *,
    (raw_district IS NULL OR city_v = '' OR starts_with(city_v, '{') OR contains(city_v, '[') OR contains(city_v, ']')
     OR contains(city_v, '"') OR lower(city_v) IN ('na', 'n.a.', 'n/a', 'none', 'nil', '-', 'null')
     OR regexp_full_match(replace(city_v, '-', ''), '[0-9]+')) AS city_bad,
    (pin_state IS NULL OR ps_v = '' OR starts_with(ps_v, '{') OR contains(ps_v, '[') OR contains(ps_v, ']')
     OR contains(ps_v, '"') OR lower(ps_v) IN ('na', 'n.a.', 'n/a', 'none', 'nil', '-', 'null')
     OR regexp_full_match(replace(ps_v, '-', ''), '[0-9]+')
     OR pin_district IS NULL OR pd_v = '' OR starts_with(pd_v, '{') OR contains(pd_v, '[') OR contains(pd_v, ']')
     OR contains(pd_v, '"') OR lower(pd_v) IN ('na', 'n.a.', 'n/a', 'none', 'nil', '-', 'null')
     OR regexp_full_match(replace(pd_v, '-', ''), '[0-9]+')) AS pin_bad
  FROM base
)
SELECT unique_id, raw_state, raw_district, postcode, pin_state, pin_district,
  CASE WHEN c IS NOT NULL AND NOT city_bad THEN 'raw' WHEN NOT pin_bad THEN 'postcode' ELSE 'none' END AS source,
  CASE WHEN c IS NOT NULL AND NOT city_bad THEN c
       WHEN NOT pin_bad THEN coalesce(pin_c, array_to_string(list_transform(string_split_regex(ps_v, '\s+'),
                                                                          lambda w: upper(w[1]) || lower(w[2:])), ' '))
  END AS state,
  CASE WHEN c IS NOT NULL AND NOT city_bad THEN city_v
       WHEN NOT pin_bad THEN array_to_string(list_transform(string_split_regex(pd_v, '\s+'),
                                                           lambda w: upper(w[1]) || lower(w[2:])), ' ')
  END AS district
FROM tested
