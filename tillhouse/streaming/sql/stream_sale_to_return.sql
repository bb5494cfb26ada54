SELECT sale.message_id AS sale_message_id, back.message_id AS return_message_id, transaction_id,
       sale.raw.store_id, sale.raw.product_id, back.clean.return_reason,
       (epoch_us(back.sent_at) - epoch_us(sale.sent_at)) / 3600e6 AS hours_to_return
FROM judged_messages sale JOIN judged_messages back USING (transaction_id)
WHERE back.clean.is_returned
    AND sale.clean.is_returned IS NOT TRUE AND sale.clean.is_cancelled IS NOT TRUE
    AND hours_to_return > 0 AND hours_to_return <= 720
