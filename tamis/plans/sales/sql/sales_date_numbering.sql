SELECT
    row_number() OVER so_far - 1 AS row_no,
    id_transaction,
    date_vente,
    montant,
    sum(coalesce(montant, 0)) OVER so_far AS running_revenue
FROM till_export_clean
WINDOW so_far AS (
    ORDER BY date_vente NULLS LAST, id_transaction, montant NULLS LAST ROWS UNBOUNDED PRECEDING
)
