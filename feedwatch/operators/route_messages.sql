-- Candidate messages per feed (own folder, else the root folder) whose subject key contains the feed's.
WITH m AS (
  SELECT DISTINCT message_id, account, received_at, subject,
         trim(regexp_replace(strip_accents(lower(coalesce(folder, ''))), '[\s\x{00A0}]+', ' ', 'g')) AS fk,
         trim(regexp_replace(strip_accents(lower(coalesce(subject, ''))), '[\s\x{00A0}]+', ' ', 'g')) AS sk
  FROM mail_messages),
f AS (
  SELECT feed, trim(regexp_replace(strip_accents(lower(folder)), '[\s\x{00A0}]+', ' ', 'g')) AS ffk,
         trim(regexp_replace(strip_accents(lower(subject)), '[\s\x{00A0}]+', ' ', 'g')) AS fsk
  FROM feed_catalog),
has AS (SELECT DISTINCT m.account, f.feed FROM m JOIN f ON m.fk = f.ffk),
scan AS (
  SELECT f.feed, m.* FROM m JOIN f ON m.fk = f.ffk
  UNION ALL
  SELECT f.feed, m.* FROM m JOIN f ON m.fk = 'caixa de entrada' AND f.ffk <> m.fk
  WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.account = m.account AND h.feed = f.feed))
SELECT DISTINCT s.feed, s.message_id, s.received_at
FROM scan s JOIN f ON s.feed = f.feed
WHERE s.subject IS NOT NULL AND contains(s.sk, f.fsk)
