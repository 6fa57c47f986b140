WITH compared AS (
    SELECT
        id_transaction, region, produit, prix_unitaire, montant,
        if(region IS NULL, NULL, montant / nullif(sum(montant) OVER (PARTITION BY region), 0))
            AS region_share,
        prix_unitaire - avg(prix_unitaire) OVER (PARTITION BY produit) AS price_gap,
        prix_unitaire / nullif(median(prix_unitaire) OVER (PARTITION BY produit), 0)
            AS relative_price
    FROM till_export_clean
)
SELECT
    *,
    if(region IS NULL, NULL, avg(relative_price) OVER (PARTITION BY region)) AS region_price_index
FROM compared
