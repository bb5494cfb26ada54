-- The latest version of each line of the feed, if it is dated and not cancelled.
SELECT clean.*
FROM judged_messages SEMI JOIN latest_messages USING (message_id)
WHERE clean.is_net_revenue AND clean.order_date IS NOT NULL
