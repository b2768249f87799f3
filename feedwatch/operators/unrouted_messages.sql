-- Root-folder messages of the last 15 days whose subject key contains no feed subject key.
WITH m AS (
  SELECT DISTINCT message_id, account, subject, received_at, folder,
         trim(regexp_replace(strip_accents(lower(coalesce(subject, ''))), '[\s\x{00A0}]+', ' ', 'g')) AS sk
  FROM mail_messages)
SELECT message_id, account, subject, received_at FROM m
WHERE trim(regexp_replace(strip_accents(lower(folder)), '[\s\x{00A0}]+', ' ', 'g')) = 'caixa de entrada'
  AND received_at >= TIMESTAMP '2026-05-26 07:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM feed_catalog f
    WHERE m.subject IS NOT NULL
      AND contains(m.sk, trim(regexp_replace(strip_accents(lower(f.subject)), '[\s\x{00A0}]+', ' ', 'g'))))
