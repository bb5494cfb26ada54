WITH priced AS (
    SELECT transaction_id, sales_amount AS charged, cost_amount, profit AS booked,
           round(repaired.quantity::DECIMAL(20, 0) * unit_price
                 * (100 - repaired.discount_percentage) * 0.01, 2)::DECIMAL(24, 2) AS calc_amount
    FROM typed_values JOIN repair_quantity_discount repaired USING (transaction_id)
), judged AS (
    SELECT *,
           abs(charged - calc_amount) AS gap,
           gap > 0.10 AND 500 * gap > abs(calc_amount) AS deviates,
           calc_amount - cost_amount - booked BETWEEN -0.05 AND 0.05 AS reconciles,
           if(deviates AND reconciles, calc_amount, charged) AS settled,
           deviates AND NOT reconciles AS unresolved
    FROM priced
)
SELECT transaction_id, calc_amount, settled::DECIMAL(14, 2) AS sales_amount,
       if(NOT unresolved AND settled - cost_amount - booked NOT BETWEEN -0.05 AND 0.05,
          settled - cost_amount, booked)::DECIMAL(14, 2) AS profit,
       unresolved AS is_unresolved_amount
FROM judged
