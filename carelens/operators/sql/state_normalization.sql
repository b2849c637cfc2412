-- Canonical state of every distinct raw state value, with its row count.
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
         ('daman and diu', 'Dadra and Nagar Haveli and Daman and Diu'))
SELECT f.address_stateOrRegion AS raw_state, a.canonical AS canonical_state, count(*) AS n_rows
FROM facilities f
LEFT JOIN aliases a ON lower(trim(f.address_stateOrRegion, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = a.alias
GROUP BY f.address_stateOrRegion, a.canonical
