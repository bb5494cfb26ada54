WITH written AS (
    SELECT transaction_id, customer_age, order_year, quantity, unit_price, discount_percentage,
           sales_amount, cost_amount, profit, delivery_days, customer_rating, inventory_level
    FROM dedup_transactions
), numbers AS (
    SELECT transaction_id,
           regexp_extract(COLUMNS(* EXCLUDE (transaction_id)), '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
    FROM written
), typed AS (
    SELECT transaction_id,
           try_cast(try_cast(n.customer_age AS DECIMAL(18, 0)) AS INT) AS customer_age,
           try_cast(if(regexp_full_match(raw.order_date, ' *\d{4}-\d\d-\d\d *')
                       AND NOT contains(raw.order_date, '0000'), raw.order_date, NULL) AS DATE)
               AS order_date,
           nullif(regexp_extract(raw.order_time, '^ *(([01]\d|2[0-3])(:[0-5]\d){2}) *$', 1), '')
               AS order_time,
           try_cast(try_cast(n.order_year AS DECIMAL(18, 0)) AS INT) AS order_year,
           try_cast(try_cast(n.quantity AS DECIMAL(18, 0)) AS INT) AS quantity,
           try_cast(n.unit_price AS DECIMAL(12, 2)) AS unit_price,
           try_cast(n.discount_percentage AS DECIMAL(6, 2)) AS discount_percentage,
           try_cast(n.sales_amount AS DECIMAL(12, 2)) AS sales_amount,
           try_cast(n.cost_amount AS DECIMAL(12, 2)) AS cost_amount,
           try_cast(n.profit AS DECIMAL(12, 2)) AS profit,
           try_cast(n.delivery_days AS DECIMAL(6, 2)) AS delivery_days,
           try_cast(n.customer_rating AS DECIMAL(4, 2)) AS customer_rating,
           try_cast(try_cast(n.inventory_level AS DECIMAL(18, 0)) AS INT) AS inventory_level
    FROM numbers n JOIN dedup_transactions raw USING (transaction_id)
), present AS (
    SELECT transaction_id,
           list_count([customer_age, order_date, order_time, order_year, quantity, unit_price,
                       discount_percentage, sales_amount, cost_amount, profit, delivery_days,
                       customer_rating, inventory_level]) AS fields
    FROM dedup_transactions
), readable AS (
    SELECT transaction_id, list_count([*COLUMNS(* EXCLUDE (transaction_id))]) AS fields
    FROM (SELECT COLUMNS(*)::VARCHAR FROM typed)
)
SELECT typed.*, (present.fields - readable.fields)::INT AS unreadable_fields
FROM typed JOIN present USING (transaction_id) JOIN readable USING (transaction_id)
