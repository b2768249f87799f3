-- Accent-free, lower-case, space-collapsed subject keys.
SELECT DISTINCT message_id, subject,
       trim(regexp_replace(strip_accents(lower(coalesce(subject, ''))), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g')) AS subject_norm
FROM mail_messages
