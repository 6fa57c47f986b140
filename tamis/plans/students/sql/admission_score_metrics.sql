WITH scored AS (
    SELECT
        admis AS truth,
        note_controle_continu AS score,
        if(score >= 10, 'Oui', 'Non') AS predicted
    FROM etudiants
    WHERE admis IN ('Oui', 'Non') AND isfinite(score)
),
counted AS (SELECT truth, score, count(*) AS n FROM scored GROUP BY ALL),
duels AS (
    SELECT sum(a.n * b.n * (1 + sign(a.score - b.score)) / 2) / sum(a.n * b.n) AS won
    FROM counted AS a JOIN counted AS b ON a.truth = 'Oui' AND b.truth = 'Non'
)
SELECT
    class_label,
    count(*) FILTER (truth = class_label) AS support,
    count(*) FILTER (truth = class_label AND predicted = class_label) AS true_positives,
    count(*) FILTER (truth != class_label AND predicted = class_label) AS false_positives,
    support - true_positives AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS precision_score,
    true_positives / greatest(support, 1) AS recall_score,
    2 * true_positives / greatest(support + true_positives + false_positives, 1) AS f1_score,
    avg((truth = predicted)::INT) AS accuracy,
    greatest(avg((truth = 'Oui')::INT), avg((truth = 'Non')::INT)) AS baseline_accuracy,
    (SELECT won FROM duels) AS roc_auc
FROM (VALUES ('Oui'), ('Non')) AS classes (class_label) LEFT JOIN scored ON true
GROUP BY class_label
