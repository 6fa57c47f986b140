WITH kept AS (
    SELECT
        * EXCLUDE (recu_le) REPLACE (if(isnan(quantite), NULL, quantite) AS quantite),
        min(recu_le) AS first_received
    FROM ventes
    GROUP BY ALL
),
rewritten AS (
    SELECT
        *,
        regexp_replace(prix_unitaire, '[^0-9,.-]', '', 'g') AS figures,
        trim(regexp_replace(region, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS spaced,
        regexp_extract_all(spaced, '\pL+|\PL+') AS runs,
        array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], '') AS titled
    FROM kept
)
SELECT
    id_transaction,
    CASE WHEN contains(date_vente, '0000') THEN NULL
         WHEN regexp_full_match(date_vente, '\d{4}-\d\d?-\d\d?')
         THEN try_strptime(date_vente, '%Y-%m-%d')
         WHEN regexp_full_match(date_vente, '\d\d?[/-]\d\d?[/-]\d{4}')
         THEN try_strptime(date_vente, ['%d/%m/%Y', '%d-%m-%Y'])
    END::DATE AS date_vente,
    CASE WHEN spaced = '' THEN '' WHEN titled = 'St-Orvel' THEN 'Saint-Orvel' ELSE titled END
        AS region,
    boutique,
    produit,
    categorie,
    try_cast(replace(figures, ',', '.') AS DOUBLE) AS prix_unitaire,
    CASE WHEN quantite > 0 AND quantite <= 50 THEN quantite END AS valid_quantity,
    coalesce(mode_paiement, 'Inconnu') AS mode_paiement,
    first_received
FROM rewritten
