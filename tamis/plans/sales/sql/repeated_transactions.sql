WITH versions AS (
    SELECT
        * EXCLUDE (recu_le) REPLACE (if(isnan(quantite), NULL, quantite) AS quantite),
        count(*) AS copies
    FROM ventes
    GROUP BY ALL
)
SELECT
    id_transaction,
    sum(copies)::BIGINT AS n_rows,
    count(*) AS n_versions,
    concat_ws(
        ',',
        if(count(DISTINCT [date_vente]) > 1, 'date_vente', NULL),
        if(count(DISTINCT [region]) > 1, 'region', NULL),
        if(count(DISTINCT [boutique]) > 1, 'boutique', NULL),
        if(count(DISTINCT [produit]) > 1, 'produit', NULL),
        if(count(DISTINCT [categorie]) > 1, 'categorie', NULL),
        if(count(DISTINCT [prix_unitaire]) > 1, 'prix_unitaire', NULL),
        if(count(DISTINCT [quantite]) > 1, 'quantite', NULL),
        if(count(DISTINCT [mode_paiement]) > 1, 'mode_paiement', NULL)
    ) AS differing_columns
FROM versions
GROUP BY id_transaction
HAVING n_rows > 1
