WITH points AS (
    SELECT 100 * daily_return AS pct FROM aligned_returns WHERE daily_return IS NOT NULL
), span AS (
    SELECT min(pct) - if(min(pct) = max(pct), 0.5, 0) AS low, max(pct) + if(min(pct) = max(pct), 0.5, 0) AS high,
           unnest(range(1, 121))::INT AS bin_no
    FROM points
), bins AS (
    SELECT bin_no, low + (bin_no - 1) * (high - low) / 120 AS lower_pct, low + bin_no * (high - low) / 120 AS upper_pct
    FROM span
    WHERE low IS NOT NULL
)
SELECT bins.*, coalesce(hits, 0) AS fund_days
FROM bins
LEFT JOIN (SELECT bin_no, count(*) AS hits FROM points ASOF JOIN bins ON pct >= lower_pct GROUP BY bin_no)
    USING (bin_no)
