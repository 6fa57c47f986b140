WITH learned AS (
    SELECT list_sort(list(DISTINCT milieu)) AS areas, list_sort(list(DISTINCT region)) AS regions
    FROM household_clean
)
SELECT
    id_menage,
    [(level = milieu)::INT FOR level IN areas[2:]] AS milieu_indicators,
    [(level = region)::INT FOR level IN regions[2:]] AS region_indicators,
    list_position(['Aucun', 'Coranique', 'Primaire', 'Secondaire', 'Supérieur'], education_chef) - 1
        AS education_ord
FROM household_clean, learned
