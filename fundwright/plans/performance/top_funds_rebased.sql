SELECT value_date, max(indexed_value) FILTER (score_rank = 1) AS fund_1,
       max(indexed_value) FILTER (score_rank = 2) AS fund_2, max(indexed_value) FILTER (score_rank = 3) AS fund_3,
       max(indexed_value) FILTER (score_rank = 4) AS fund_4, max(indexed_value) FILTER (score_rank = 5) AS fund_5,
       max(indexed_value) FILTER (series_id = 'NIFTY50') AS nifty50,
       max(indexed_value) FILTER (series_id = 'NIFTY100') AS nifty100
FROM rebased_comparison LEFT JOIN fund_scorecard ON series_id = amfi_code::VARCHAR
GROUP BY value_date
