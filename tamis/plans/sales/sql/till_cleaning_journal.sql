WITH sent AS (
    SELECT DISTINCT * EXCLUDE (recu_le) FROM ventes WHERE NOT isnan(quantite)
),
counts AS (
    SELECT
        (SELECT count(*) FROM ventes) AS rows_read,
        (SELECT count(*) FROM ventes) - count(*) AS duplicates_removed,
        count(*) - count(prix_unitaire) AS prices_unparsed,
        count(*) - count(date_vente) AS dates_unparsed,
        count(region) FILTER (region NOT IN (SELECT region FROM regions_ref)) AS regions_unlisted,
        (SELECT count(*) FROM sent WHERE quantite <= 0 OR quantite > 50) AS quantities_invalid,
        count(*) FILTER (quantite_imputee) AS quantities_imputed,
        count(*) - count(quantite) AS quantities_unfilled,
        count(*) AS rows_kept
    FROM till_export_clean
)
SELECT
    step,
    list_position(
        ['rows_read', 'duplicates_removed', 'prices_unparsed', 'dates_unparsed', 'regions_unlisted',
         'quantities_invalid', 'quantities_imputed', 'quantities_unfilled', 'rows_kept'],
        step
    ) AS step_no,
    n_rows
FROM (UNPIVOT counts ON * INTO NAME step VALUE n_rows)
