SELECT t.* REPLACE (
    d.day AS transaction_date,
    kind.canonical AS transaction_type,
    floor(n.number)::BIGINT AS amount_inr,
    kyc.canonical AS kyc_status
)
FROM investor_transactions t
JOIN readable_dates d ON d.spelling = t.transaction_date
JOIN readable_numbers n ON n.spelling = t.amount_inr
JOIN known_categories kind ON kind.column_name = 'transaction_type' AND kind.spelling = t.transaction_type
JOIN known_categories kyc ON kyc.column_name = 'kyc_status' AND kyc.spelling = t.kyc_status
WHERE n.number > 0 AND n.number < pow(2, 63)
