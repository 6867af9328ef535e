SELECT dataset, copies, count(*) AS distinct_rows
FROM (SELECT dataset, count(*) AS copies FROM source_cells GROUP BY dataset, cells)
WHERE copies > 1
GROUP BY dataset, copies
