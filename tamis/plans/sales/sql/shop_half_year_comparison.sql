SELECT
    boutique,
    nullif(count(*) FILTER (month(date_vente) <= 6), 0) AS n_transactions_h1,
    sum(coalesce(montant, 0)) FILTER (month(date_vente) <= 6) AS revenue_h1,
    nullif(count(*) FILTER (month(date_vente) > 6), 0) AS n_transactions_h2,
    sum(coalesce(montant, 0)) FILTER (month(date_vente) > 6) AS revenue_h2,
    100 * (revenue_h2 - revenue_h1) / nullif(revenue_h1, 0) AS change_pct
FROM till_export_clean
WHERE boutique IS NOT NULL AND date_vente IS NOT NULL
GROUP BY boutique
