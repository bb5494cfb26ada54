SELECT * EXCLUDE (copies) FROM dedup_transactions ANTI JOIN latest_messages USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at) FROM latest_messages
