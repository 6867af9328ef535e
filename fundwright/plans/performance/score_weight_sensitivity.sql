WITH scenarios AS (
    SELECT amfi_code,
           [score_3yr_return_rank, score_sharpe_rank, score_alpha_rank, score_expense_rank, score_drawdown_rank]
               AS ranks,
           unnest(range(11)) AS scenario
    FROM percentile_ranks
), weighted AS (
    SELECT *, [
        [0.30, 0.25, 0.20, 0.15, 0.10][i]::DOUBLE * CASE scenario WHEN i THEN 0.5 WHEN i + 5 THEN 2 ELSE 1 END
        FOR i IN range(1, 6)
    ] AS weights
    FROM scenarios
    WHERE list_count(ranks) = 5
), scores AS (
    SELECT amfi_code, scenario, list_sum([ranks[i] * weights[i] FOR i IN range(1, 6)]) / list_sum(weights) AS score
    FROM weighted
), places AS (
    SELECT *, 1 + (SELECT count(*) FROM scores o WHERE o.scenario = s.scenario AND o.score > s.score + 1e-9) AS place
    FROM scores s
)
SELECT amfi_code, max(place) FILTER (scenario = 0) AS base_rank, min(place) AS best_rank, max(place) AS worst_rank,
       min(score) AS min_score, max(score) AS max_score, (count(*) FILTER (place <= 10))::INT AS top_ten_scenarios
FROM places
GROUP BY amfi_code
