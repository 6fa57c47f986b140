SELECT * REPLACE (
    CASE WHEN taille_menage >= 1 AND taille_menage != 99 THEN taille_menage END AS taille_menage,
    CASE WHEN age_chef > 0 AND isfinite(age_chef) THEN age_chef END AS age_chef,
    CASE WHEN education_chef IN ('Aucun', 'Coranique', 'Primaire', 'Secondaire', 'Supérieur')
         THEN education_chef END AS education_chef,
    CASE WHEN revenu_mensuel_fcfa > 0 AND isfinite(revenu_mensuel_fcfa)
         THEN revenu_mensuel_fcfa END AS revenu_mensuel_fcfa,
    CASE WHEN depenses_mensuelles_fcfa > 0 AND isfinite(depenses_mensuelles_fcfa)
         THEN depenses_mensuelles_fcfa END AS depenses_mensuelles_fcfa,
    CASE WHEN acces_electricite IN ('Oui', 'Non') THEN acces_electricite END AS acces_electricite,
    CASE WHEN acces_internet IN ('Oui', 'Non') THEN acces_internet END AS acces_internet,
    CASE WHEN utilise_mobile_money IN ('Oui', 'Non')
         THEN utilise_mobile_money END AS utilise_mobile_money
)
FROM menages
