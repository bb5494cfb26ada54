SELECT any_value(lines) AS deduped_count, count(*) AS clean_count,
       deduped_count - clean_count AS dropped_rows,
       clean_count - count(transaction_id) AS null_tx_id,
       clean_count - count(customer_id) AS null_cust_id,
       clean_count - count(product_id) AS null_prod_id,
       clean_count - count(store_id) AS null_store_id,
       clean_count - count(order_date) AS null_dates,
       clean_count - count(delivery_days) AS null_delivery_days,
       clean_count - count(sales_amount + profit) AS null_financials,
       count(*) FILTER (quantity < 1) AS invalid_quantity_remaining,
       count(*) FILTER (discount_percentage NOT BETWEEN 0 AND 30 OR discount_percentage % 5 <> 0)
           AS invalid_discounts_remaining,
       count(*) FILTER (NOT is_unresolved_amount
                        AND sales_amount - cost_amount - profit NOT BETWEEN -0.05 AND 0.05)
           AS broken_pnl_reconciliations
FROM (SELECT *, (SELECT count(*) FROM dedup_transactions) AS lines FROM sales_clean)
