WITH spellings AS (
    SELECT store_id, region, count(*) AS n FROM dedup_transactions
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, region_clean AS listed_region,
       CASE WHEN region_clean IS NULL THEN 'unlisted'
            WHEN sum(n) IS NULL THEN 'idle'
            ELSE 'listed' END AS status,
       ifnull(sum(n), 0)::BIGINT AS line_count,
       first(region ORDER BY region IS NULL, n DESC, region) AS usual_spelling,
       count(region) AS spellings,
       sum(if(region <> region_clean, n, 0))::BIGINT AS respelt_lines
FROM spellings FULL JOIN store_regions USING (store_id)
GROUP BY store_id, region_clean
