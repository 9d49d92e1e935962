-- Feed messages set aside, with their reason.
SELECT msg_offset, msg_key, reason FROM feed_rows WHERE reason IS NOT NULL
