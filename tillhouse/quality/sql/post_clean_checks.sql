SELECT (SELECT count(*) FROM dedup_transactions) AS deduped_rows, count(*) AS clean_rows,
       count(*) FILTER (list_count([clean.customer_name, clean.region, clean.product_category,
                                    clean.payment_method, clean.order_status]) < 5)
           AS rows_missing_core_fields,
       count(nullif(clean.sales_amount - reported.sales_amount, 0)) AS rows_changed,
       sum(nullif(clean.sales_amount - reported.sales_amount, 0)) AS net_revenue_impact
FROM line_findings
