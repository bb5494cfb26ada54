WITH labels AS (
    SELECT transaction_id, customer_segment, sales_channel, city, order_status, shipping_method,
           return_flag, return_reason, payment_method, product_category, product_subcategory
    FROM dedup_transactions
), runs AS (
    SELECT transaction_id,
           regexp_extract_all(trim(COLUMNS(* EXCLUDE (transaction_id)), ' '),
                              '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')
    FROM labels
)
SELECT transaction_id,
       list_reduce(COLUMNS(* EXCLUDE (transaction_id)),
                   lambda done, run: done || upper(run[1]) || lower(run[2:]), '')
FROM runs
