"""Customer classification trained on manually assigned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, lit

from tamis.functions.columns import constant_array
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.batches import spread
from tamis.operators.features.encoding import fit_one_hot_encodings
from tamis.operators.models.forest import ForestSettings, fit_forest
from tamis.operators.models.metrics import accuracy_against_baseline
from tamis.operators.sampling import with_train_test_subset
from tamis.plans.customers.usage import KEY, LABEL, USAGE_COLUMNS, load_usable_customers
from tamis.sources.tables import Output


def segment_label_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = ForestSettings.trees,
    depth: int = ForestSettings.depth,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a random forest on the labelled customers, and classify all the others.

    The test accuracy and the majority-class baseline are written to ``segment_label_accuracy``.
    """
    customers_df = load_usable_customers(spark, source)
    split_df = spread(
        with_train_test_subset(customers_df, KEY, LABEL, seed=seed),
        customers_df.count(),
    )
    train_df = split_df.filter("subset = 'train'")
    (encoding,) = fit_one_hot_encodings(train_df, [LABEL], drop_first=False)
    settings = ForestSettings(trees, depth=depth, seed=seed)
    forest = fit_forest(
        train_df,
        KEY,
        encoding.index - 1,
        len(encoding.levels),
        array(*USAGE_COLUMNS),
        settings,
    )
    if forest:
        scored_df = forest.score(split_df)
    else:
        scored_df = split_df.withColumn(
            "probabilities", lit(None).cast("array<double>")
        )
    confidence = array_max("probabilities")
    predicted_idx = array_position("probabilities", confidence) - 1
    predicted = constant_array(encoding.levels, "string")[predicted_idx]

    store = Output(spark, output)
    columns = [
        KEY,
        LABEL,
        "subset",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    ]
    predictions_df = store.publish("segment_label_forest", scored_df.select(columns))
    store.publish(
        "segment_label_accuracy",
        accuracy_against_baseline(predictions_df, LABEL, "predicted"),
    )
    return predictions_df
