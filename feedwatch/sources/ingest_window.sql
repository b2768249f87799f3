-- Messages received since 00:00 on the first day of the month before the run month (2026-06-10).
SELECT DISTINCT message_id, account, folder, subject, received_at
FROM mail_messages
WHERE received_at >= TIMESTAMP '2026-05-01 00:00:00'
