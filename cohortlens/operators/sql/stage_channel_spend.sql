-- uses:
SELECT CAST(spend_month AS DATE) AS spend_month,
       lower(regexp_replace(acquisition_channel_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS acquisition_channel_id,
       CAST(CAST(marketing_spend AS VARCHAR) AS DECIMAL(12,2)) AS marketing_spend
FROM raw_channel_spend
WHERE spend_month IS NOT NULL
