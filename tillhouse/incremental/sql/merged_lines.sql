SELECT * EXCLUDE (message_id) FROM merge_feed_upsert
