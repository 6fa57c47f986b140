SELECT
    region,
    sum(coalesce(montant, 0)) FILTER (quarter(date_vente) = 1) AS q1,
    sum(coalesce(montant, 0)) FILTER (quarter(date_vente) = 2) AS q2,
    sum(coalesce(montant, 0)) FILTER (quarter(date_vente) = 3) AS q3,
    sum(coalesce(montant, 0)) FILTER (quarter(date_vente) = 4) AS q4
FROM till_export_clean
WHERE region IS NOT NULL AND date_vente IS NOT NULL
GROUP BY region
