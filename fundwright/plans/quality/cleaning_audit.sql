SELECT ((SELECT count(*) FROM nav_history) - coalesce(sum(versions), 0))::BIGINT AS nav_unreadable,
       coalesce(sum(versions - 1), 0)::BIGINT AS nav_duplicates,
       count(*) FILTER (nav <= 0) AS nav_non_positive,
       count(*) FILTER (nav > 0) AS nav_kept,
       (SELECT count(*) FROM nav_calendar_fill WHERE is_filled) AS nav_filled_days,
       (SELECT count(*) FROM investor_transactions
        WHERE NOT EXISTS (SELECT 1 FROM readable_numbers WHERE spelling = amount_inr AND number > 0)) AS bad_amounts,
       (SELECT count(*) FROM investor_transactions) - (SELECT count(*) FROM transactions_clean) AS transactions_dropped,
       (SELECT count(*) FROM performance_clean WHERE anomaly_flags <> '') AS flagged_schemes,
       (SELECT min(expense_ratio_pct) FROM performance_clean) AS min_expense_ratio_pct,
       (SELECT max(expense_ratio_pct) FROM performance_clean) AS max_expense_ratio_pct
FROM nav_versions
