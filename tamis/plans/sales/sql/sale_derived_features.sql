SELECT
    id_transaction,
    date_vente,
    montant,
    year(date_vente)::INT AS year_no,
    quarter(date_vente)::INT AS quarter_no,
    month(date_vente)::INT AS month_no,
    dayofyear(date_vente)::INT AS day_of_year,
    dayname(date_vente) AS day_name,
    round(sin(2 * pi() * month_no / 12), 9) + 0.0::DOUBLE AS month_sin,
    round(cos(2 * pi() * month_no / 12), 9) + 0.0::DOUBLE AS month_cos,
    CASE WHEN montant < 2000 THEN 'petit' WHEN montant < 20000 THEN 'moyen' ELSE 'grand' END
        AS taille_panier,
    CASE WHEN montant >= 20000 THEN '>=20k' WHEN montant >= 2000 THEN '2k-20k'
         WHEN montant >= 0 THEN '<2k' END AS tranche
FROM till_export_clean
