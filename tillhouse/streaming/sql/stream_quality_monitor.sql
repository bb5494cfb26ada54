SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, raw.store_id,
       sum(raw.copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (transaction_id IS NULL) AS missing_id,
       count(*) FILTER (reported.unreadable_fields > 0) AS unreadable,
       count(*) FILTER (is_bad_qty) AS bad_quantity,
       count(*) FILTER (is_bad_disc) AS bad_discount,
       count(*) FILTER (clean.is_unresolved_amount) AS unresolved,
       count(*) FILTER (make_timestamp(epoch_us(sent_at))::DATE - reported.order_date > 7) AS late
FROM judged_messages
GROUP BY ALL
