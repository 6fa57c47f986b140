SELECT
    id_menage,
    coalesce(
        h.revenu_mensuel_fcfa,
        median(h.revenu_mensuel_fcfa) FILTER (h.education_chef IS NOT NULL) OVER peers
    ) AS revenu_mensuel_fcfa,
    coalesce(h.taille_menage, median(h.taille_menage) OVER ()) AS taille_menage,
    coalesce(h.age_chef, avg(h.age_chef) OVER ()) AS age_chef,
    coalesce(h.education_chef, (
        SELECT other.education_chef FROM household_clean AS other
        GROUP BY 1 ORDER BY count(other.education_chef) DESC, 1 LIMIT 1
    )) AS education_chef,
    h.revenu_mensuel_fcfa IS NULL AS income_missing,
    h.taille_menage IS NULL AS size_missing,
    h.age_chef IS NULL AS age_missing,
    h.education_chef IS NULL AS education_missing
FROM household_clean AS h
WINDOW peers AS (PARTITION BY milieu, h.education_chef)
