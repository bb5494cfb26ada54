SELECT message_id, sent_at, message.transaction_id, finding.* EXCLUDE (transaction_id)
FROM (SELECT DISTINCT message_id, sent_at, transaction_id FROM pos_feed) message
JOIN {line_findings over messages_as_lines} finding ON finding.transaction_id = message_id::VARCHAR
