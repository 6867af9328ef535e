-- Every known spelling of a transaction type or KYC state, with its canonical name.
WITH synonyms(column_name, token, canonical) AS (
    VALUES ('transaction_type', 'sip', 'SIP'),
           ('transaction_type', 'systematicinvestmentplan', 'SIP'),
           ('transaction_type', 'lumpsum', 'Lumpsum'),
           ('transaction_type', 'lump sum', 'Lumpsum'),
           ('transaction_type', 'onetime', 'Lumpsum'),
           ('transaction_type', 'onetimeinvestment', 'Lumpsum'),
           ('transaction_type', 'redemption', 'Redemption'),
           ('transaction_type', 'redeem', 'Redemption'),
           ('kyc_status', 'verified', 'Verified'),
           ('kyc_status', 'approved', 'Verified'),
           ('kyc_status', 'pending', 'Pending')
)
SELECT column_name, spelling, canonical
FROM (SELECT transaction_type AS spelling FROM investor_transactions UNION SELECT kyc_status FROM investor_transactions)
JOIN synonyms ON token = regexp_replace(lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')), '[^a-z0-9 ]', '', 'g')
