SELECT
    id_menage, region, taille_menage, revenu_mensuel_fcfa,
    coalesce(education_chef IN ('Secondaire', 'Supérieur'), false) AS secondary_or_more
FROM household_clean
WHERE milieu = 'Rural' AND taille_menage > 15
