-- Feed key of each subject by ordered substring rules (lower case, accents kept).
WITH s AS (SELECT DISTINCT message_id, subject, lower(coalesce(subject, '')) AS s FROM mail_messages)
SELECT message_id, subject, CASE
  WHEN contains(s, 'servicos') THEN CASE WHEN contains(s, 'lista') OR contains(s, 'cadastro') THEN 'Lista Servicos' ELSE 'Consolidado de servicos' END
  WHEN contains(s, 'produtos') THEN CASE WHEN contains(s, 'lista') OR contains(s, 'relatorio') THEN 'Lista Produtos' ELSE 'Consolidado de produtos' END
  WHEN contains(s, 'pacotes') THEN 'Consolidado de pacotes'
  WHEN contains(s, 'agendamento') THEN 'Agendamentos'
  WHEN contains(s, 'despesa') THEN 'Despesas'
  WHEN contains(s, 'estoque') THEN CASE WHEN contains(s, 'mensal') THEN 'Estoque Mensal' ELSE 'Estoque Diario' END
  WHEN contains(s, 'pagamentos') OR contains(s, 'forma') THEN 'Formas de Pagamento'
  WHEN contains(s, 'cliente') THEN 'Clientes'
  WHEN contains(s, 'profissionais') THEN 'Profissionais'
  ELSE '' END AS feed_key
FROM s
