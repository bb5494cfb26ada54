WITH refreshed AS MATERIALIZED (SELECT * FROM {dim_customer over merged_lines})
SELECT customer_id,
       if(customer_id IN (SELECT customer_id FROM dim_customer), 'update', 'insert') AS change_type,
       * EXCLUDE (customer_id)
FROM (FROM refreshed EXCEPT FROM dim_customer)
UNION ALL BY NAME
SELECT *, 'delete' AS change_type FROM dim_customer ANTI JOIN refreshed USING (customer_id)
