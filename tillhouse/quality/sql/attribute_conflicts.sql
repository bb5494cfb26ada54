WITH claims AS (
    UNPIVOT (FROM dedup_transactions)
    ON store_name, country, region, city, product_name, product_category, product_subcategory,
       customer_name, customer_gender, customer_age
    INTO NAME attribute VALUE claimed
), tally AS (
    SELECT attribute,
           CASE WHEN attribute LIKE 'product%' THEN product_id
                WHEN attribute LIKE 'customer%' THEN customer_id
                ELSE store_id END AS entity_id,
           lower(trim(claimed, ' ')) AS variant, count(*) AS n
    FROM claims
    GROUP BY ALL
)
SELECT attribute, entity_id, count(*) AS variants, sum(n)::BIGINT AS line_count,
       first(variant ORDER BY n DESC, variant) AS top_value, line_count - max(n) AS dissenting_lines
FROM tally
WHERE entity_id IS NOT NULL
GROUP BY attribute, entity_id
HAVING variants > 1
