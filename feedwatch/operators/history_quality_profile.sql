-- Closing history quality per feed and month.
SELECT feed, CAST(date_trunc('month', closing_at) AS DATE) AS month,
       count(*) AS rows,
       count(*) - count(DISTINCT (feed, closing_at, entry_id, item, professional_id, customer, amount, quantity, source_file)) AS duplicate_rows,
       count(*) FILTER (WHERE entry_id IS NULL) AS null_entry_ids,
       count(*) FILTER (WHERE customer IS NULL) AS null_customers,
       sum(amount) AS amount_total
FROM closing_history GROUP BY ALL
