WITH known AS (
    SELECT investor_id, transaction_date AS valid_from, count(*) OVER (PARTITION BY investor_id, transaction_date) AS n,
           {
               'state': last_value(state IGNORE NULLS) OVER so_far,
               'city': last_value(city IGNORE NULLS) OVER so_far,
               'city_tier': last_value(city_tier IGNORE NULLS) OVER so_far,
               'age_group': last_value(age_group IGNORE NULLS) OVER so_far,
               'gender': last_value(gender IGNORE NULLS) OVER so_far,
               'annual_income_lakh':
                   last_value(if(isfinite(annual_income_lakh), annual_income_lakh, NULL) IGNORE NULLS) OVER so_far,
               'kyc_status': last_value(kyc_status IGNORE NULLS) OVER so_far
           } AS details
    FROM transactions_clean
    WHERE investor_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY investor_id ORDER BY transaction_date, ingest_seq)
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY investor_id, transaction_date)
), flagged AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY investor_id ORDER BY valid_from) AS differs
    FROM known
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY investor_id ORDER BY valid_from)::INT AS version_no FROM flagged
), spells AS (
    SELECT investor_id, version_no, min(valid_from) AS valid_from, any_value(details) AS details, sum(n)::BIGINT AS n
    FROM numbered
    GROUP BY investor_id, version_no
)
SELECT investor_id, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY investor_id ORDER BY version_no) - 1 AS valid_to,
       details.*, n AS transaction_count
FROM spells
