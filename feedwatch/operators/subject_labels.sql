-- Feed subjects without the system tags and the automatic-mail suffix.
SELECT feed, trim(replace(replace(replace(subject, '[Sistema][Relatorio]', ''), '[Sistema][Cadastro]', ''), ' - Email automatico', '')) AS label
FROM feed_catalog
