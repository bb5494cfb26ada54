SELECT DISTINCT ON (transaction_id) *
FROM pos_feed
WHERE transaction_id IS NOT NULL
ORDER BY sent_at DESC, message_id DESC
