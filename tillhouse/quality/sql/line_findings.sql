-- Each line in its raw, reported and cleaned form, with what the money rules found.
SELECT transaction_id, raw, reported, clean, is_bad_qty, is_bad_disc, calc_amount
FROM dedup_transactions raw
JOIN typed_values reported USING (transaction_id)
JOIN sales_clean clean USING (transaction_id)
JOIN repair_quantity_discount USING (transaction_id)
JOIN reconcile_amounts USING (transaction_id)
