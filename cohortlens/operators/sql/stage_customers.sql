-- uses:
SELECT customer_id, signup_timestamp,
       CAST(date_trunc('month', signup_timestamp) AS DATE) AS signup_month,
       ch AS acquisition_channel_id, cc AS country_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY signup_timestamp ASC NULLS LAST, ch ASC NULLS LAST, cc ASC NULLS LAST) AS rn
  FROM (
    SELECT customer_id, signup_timestamp,
           lower(regexp_replace(acquisition_channel_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS ch,
           upper(regexp_replace(country_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS cc
    FROM raw_customers
    WHERE customer_id IS NOT NULL
  ) n
) r
WHERE rn = 1
