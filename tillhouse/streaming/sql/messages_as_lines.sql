-- Every message as a line of its own, keyed by its message id, for the cleaning rules to work on.
SELECT * EXCLUDE (message_id, sent_at) REPLACE (message_id::VARCHAR AS transaction_id) FROM pos_feed
