SELECT
    quantite,
    if(quantite > 0, 'too_large', 'not_positive') AS fault,
    count(*) AS n_rows,
    count(DISTINCT boutique) AS n_shops
FROM ventes
WHERE (quantite <= 0 OR quantite > 50) AND NOT isnan(quantite)
GROUP BY quantite
