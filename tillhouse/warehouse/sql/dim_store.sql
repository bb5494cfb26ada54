WITH ballots AS (
    UNPIVOT (SELECT store_id, store_name, country, region, city FROM sales_clean)
    ON store_name, country, region, city INTO NAME attribute VALUE variant
), winners AS (
    SELECT store_id, attribute, first(variant ORDER BY votes DESC, variant) AS winner
    FROM (SELECT *, count(*) AS votes FROM ballots GROUP BY ALL)
    GROUP BY ALL
)
SELECT store_id,
       any_value(winner) FILTER (attribute = 'store_name') AS store_name,
       any_value(winner) FILTER (attribute = 'country') AS country,
       any_value(winner) FILTER (attribute = 'region') AS region,
       any_value(winner) FILTER (attribute = 'city') AS city
FROM (SELECT DISTINCT store_id FROM sales_clean WHERE store_id IS NOT NULL)
LEFT JOIN winners USING (store_id)
GROUP BY store_id
