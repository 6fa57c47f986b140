WITH points AS (
    SELECT
        filiere,
        tutorat,
        unnest(['heures_etude_semaine', 'heures_etude_semaine', 'note_controle_continu'])
            AS x_column,
        unnest(['note_controle_continu', 'note_examen', 'note_examen']) AS y_column,
        unnest([heures_etude_semaine, heures_etude_semaine, note_controle_continu]) AS x,
        unnest([note_controle_continu, note_examen, note_examen]) AS y
    FROM etudiants
)
SELECT
    filiere, tutorat, x_column, y_column, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM points
WHERE tutorat IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY filiere, tutorat, x_column, y_column
