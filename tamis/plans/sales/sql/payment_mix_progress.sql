WITH months AS (
    SELECT
        region,
        last_day(date_vente) AS month_end,
        count(*) AS n_transactions,
        100 * avg((mode_paiement = 'Espèces')::INT) AS pct_cash,
        100 * avg((mode_paiement IN ('Mobile Azuli', 'Mobile Torvo'))::INT) AS pct_mobile,
        100 * avg((mode_paiement = 'Carte')::INT) AS pct_card,
        100 * avg((mode_paiement = 'Inconnu')::INT) AS pct_unknown,
        100 * avg((
            mode_paiement NOT IN ('Espèces', 'Mobile Azuli', 'Mobile Torvo', 'Carte', 'Inconnu')
        )::INT) AS pct_other
    FROM till_export_clean
    WHERE region IS NOT NULL AND date_vente IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.pct_mobile AS previous_pct_mobile
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.region = this.region AND last_day(earlier.month_end + 1) = this.month_end
