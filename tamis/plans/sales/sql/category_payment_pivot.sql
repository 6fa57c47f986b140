SELECT
    coalesce(categorie, 'Total') AS categorie,
    grouping(categorie) = 1 AS is_total,
    sum(amount) FILTER (mode_paiement = 'Espèces') AS especes,
    sum(amount) FILTER (mode_paiement = 'Mobile Azuli') AS mobile_azuli,
    sum(amount) FILTER (mode_paiement = 'Mobile Torvo') AS mobile_torvo,
    sum(amount) FILTER (mode_paiement = 'Carte') AS carte,
    sum(amount) FILTER (mode_paiement = 'Inconnu') AS inconnu,
    sum(amount) FILTER (
        mode_paiement NOT IN ('Espèces', 'Mobile Azuli', 'Mobile Torvo', 'Carte', 'Inconnu')
    ) AS autre,
    sum(amount) AS total
FROM (SELECT *, coalesce(montant, 0) AS amount FROM till_export_clean)
GROUP BY ROLLUP (categorie)
