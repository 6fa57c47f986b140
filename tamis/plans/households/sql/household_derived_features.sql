SELECT
    id_menage,
    revenu_mensuel_fcfa - depenses_mensuelles_fcfa AS epargne,
    revenu_mensuel_fcfa / taille_menage AS revenu_par_personne,
    depenses_mensuelles_fcfa / revenu_mensuel_fcfa AS taux_depense,
    1 - taux_depense AS taux_epargne,
    ln(revenu_mensuel_fcfa) AS log_revenu,
    ln(depenses_mensuelles_fcfa) AS log_depenses,
    CASE WHEN age_chef <= 30 THEN '<30' WHEN age_chef <= 45 THEN '30-44'
         WHEN age_chef <= 60 THEN '45-59' WHEN age_chef <= 120 THEN '60+' END AS tranche_age,
    if(milieu = 'Urbain' AND acces_internet = 'Oui', 1, 0) AS urbain_x_internet,
    (revenu_mensuel_fcfa IS NULL)::INT AS revenu_manquant
FROM household_clean
