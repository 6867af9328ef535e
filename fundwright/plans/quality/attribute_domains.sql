WITH cells AS (
    SELECT attribute, attribute_value FROM (
        UNPIVOT fund_master ON fund_house, category, sub_category, plan, risk_category
        INTO NAME attribute VALUE attribute_value
    )
    UNION ALL
    SELECT attribute, attribute_value FROM (
        UNPIVOT investor_transactions ON state, age_group, city_tier INTO NAME attribute VALUE attribute_value
    )
)
SELECT attribute, attribute_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY attribute ORDER BY attribute_value) AS value_no,
       count(*) OVER (PARTITION BY attribute) AS distinct_values
FROM cells
GROUP BY attribute, attribute_value
