WITH stages AS (
    SELECT 'raw' AS stage, count(*) AS n_rows, MAP {
        'id_unique': count(*) - count(DISTINCT id_transaction),
        'region_listed': count(*) - count(*) FILTER (region IN (SELECT region FROM regions_ref)),
        'quantity_positive': count(*) FILTER (quantite <= 0),
        'quantity_at_most_50': count(*) FILTER (quantite > 50 AND NOT isnan(quantite)),
        'price_numeric': count(*) FILTER (NOT regexp_full_match(prix_unitaire, '-?\d+(\.\d+)?'))
    } AS failures
    FROM ventes
    UNION ALL
    SELECT 'clean', count(*), MAP {
        'id_unique': count(*) - count(DISTINCT id_transaction),
        'region_listed': count(*) - count(*) FILTER (region IN (SELECT region FROM regions_ref)),
        'quantity_in_range': count(*) - count(*) FILTER (quantite BETWEEN 1 AND 50),
        'price_positive': count(*) - count(*) FILTER (prix_unitaire > 0),
        'date_converted': count(*) - count(date_vente)
    }
    FROM till_export_clean
)
SELECT stage, rule.key AS rule_name, n_rows, rule.value AS n_failed, rule.value = 0 AS passed
FROM (SELECT *, unnest(map_entries(failures)) AS rule FROM stages)
