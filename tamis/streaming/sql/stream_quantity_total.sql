SELECT
    count(*) AS n_rows,
    count(*) FILTER (NOT isnan(quantite)) AS n_quantities,
    coalesce(sum(greatest(quantite, 0)) FILTER (NOT isnan(quantite)), 0) AS total_quantity
FROM ventes
