-- Dating and freshness lags implied by each feed's subject and key.
WITH l AS (
  SELECT feed, lag_days, sla_lag_days,
    CAST(CASE WHEN contains(lower(subject), 'consolidado') OR contains(lower(subject), 'pagamento') THEN 2
         WHEN contains(lower(subject), 'agendamento') OR contains(lower(subject), 'despesa')
              OR (contains(lower(subject), 'estoque') AND contains(lower(subject), 'diario')) THEN 1 ELSE 0 END AS INTEGER) AS dating_lag,
    CAST(CASE WHEN contains(feed, 'Consolidado') OR contains(feed, 'Pagamento') THEN 2 ELSE 1 END AS INTEGER) AS sla_lag
  FROM feed_catalog)
SELECT feed, dating_lag, sla_lag, dating_lag = lag_days AND sla_lag = sla_lag_days AS agrees FROM l
