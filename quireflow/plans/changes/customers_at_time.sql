SELECT * EXCLUDE (is_present, since, until) FROM dated_customers
WHERE is_present
  AND since <= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND until > TIMESTAMPTZ '2024-03-04 00:00:00+00'
