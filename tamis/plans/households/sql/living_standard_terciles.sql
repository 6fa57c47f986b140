SELECT
    id_menage,
    revenu_mensuel_fcfa / taille_menage AS revenu_par_tete,
    CASE WHEN revenu_par_tete <= quantile_cont(revenu_par_tete, 1 / 3) OVER () * (1 + 1e-12)
         THEN 'bas'
         WHEN revenu_par_tete <= quantile_cont(revenu_par_tete, 2 / 3) OVER () * (1 + 1e-12)
         THEN 'moyen'
         WHEN revenu_par_tete IS NOT NULL THEN 'élevé'
    END AS niveau_vie
FROM household_clean
