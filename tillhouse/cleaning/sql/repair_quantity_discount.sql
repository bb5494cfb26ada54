-- Whole cents and hundredths of a percent keep every comparison exact.
WITH whole AS (
    SELECT transaction_id, quantity AS reported_quantity, discount_percentage AS reported_discount,
           quantity < 1 AS is_bad_qty,
           NOT (discount_percentage BETWEEN 0 AND 30 AND discount_percentage % 5 = 0)
               AS is_bad_disc,
           sales_amount - cost_amount - profit BETWEEN -0.05 AND 0.05 AS profit_confirms_sales,
           (sales_amount * 100)::HUGEINT AS charge,
           (unit_price * 100)::HUGEINT AS price,
           10000 - (discount_percentage * 100)::HUGEINT AS paid
    FROM typed_values
), counted AS (
    SELECT *,
           if(is_bad_qty AND profit_confirms_sales AND price > 0 AND paid > 0,
              sign(charge) * ((20000 * abs(charge) + price * paid) // (2 * price * paid)),
              reported_quantity)::BIGINT AS quantity
    FROM whole
)
SELECT transaction_id, is_bad_qty, is_bad_disc, profit_confirms_sales, quantity,
       CASE WHEN (is_bad_disc AND profit_confirms_sales) IS NOT TRUE THEN reported_discount
            WHEN quantity > 0 AND price <> 0 THEN
                list_min([[abs(100 * charge - (100 - tier) * price * quantity), tier]
                          FOR tier IN range(0, 35, 5)])[2]::DECIMAL(6, 2)
       END AS discount_percentage
FROM counted
