"""Impute missing values: predict labels from other attributes, and readings from location and hour of day."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.functions.sqltext import double, doubles
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage

_TRAINING_ROWS_PER_TASK = 20_000
_MAX_TRAINING_TASKS = 20_000

# Decimal sums are order-independent, so the same training rows always give the same model. Readings are first
# divided by the power of two below the largest absolute value to preserve double precision at any magnitude.
_EXACT_DECIMAL_TYPE = "DECIMAL(20, 18)"
_CELL_SIZES = (4.0, 1.0, 0.25)
# Pseudo-count, in readings, used to shrink a cell's estimate toward that of its parent cell.
_PRIOR_WEIGHT = 3


def classify(
    df: DataFrame, key: str, features: Sequence[str], label: str, training: str
) -> DataFrame:
    """Add a ``predicted`` label to all rows, using a decision tree fitted on those matching the ``training`` predicate.

    Features must be non-negative numbers. Missing values are imputed as -1 so that the tree can split on them.
    """
    feature_columns = {
        f"_feature_{i}": F.expr(f"coalesce(nanvl(double({name}), NULL), -1)")
        for i, name in enumerate(features)
    }
    staged = stage(df.withColumns(feature_columns), known=f"count_if({training})")
    if not staged.metrics["known"]:
        return df.withColumn("predicted", F.lit(None).cast("string"))
    # The tree samples its split points. Partitioning that depends only on the training rows keeps it reproducible.
    n_partitions = min(
        math.ceil(staged.metrics["known"] / _TRAINING_ROWS_PER_TASK),
        _MAX_TRAINING_TASKS,
    )
    training_df = checkpoint(
        staged.rows.filter(training)
        .repartition(n_partitions, key)
        .sortWithinPartitions(key)
    )
    stages = [
        StringIndexer(inputCol=label, outputCol="_label", handleInvalid="keep"),
        VectorAssembler(inputCols=list(feature_columns), outputCol="_features"),
        DecisionTreeClassifier(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_class",
            maxDepth=6,
            minInstancesPerNode=5,
            seed=0,
        ),
    ]
    indexer, assembler, tree = Pipeline(stages=stages).fit(training_df).stages
    decoder = IndexToString(
        inputCol="_class", outputCol="predicted", labels=indexer.labels
    )
    return decoder.transform(tree.transform(assembler.transform(staged.rows))).select(
        *df.columns, "predicted"
    )


def interpolate(
    training_df: DataFrame, target_df: DataFrame, value_column: str, time_column: str
) -> DataFrame:
    """Add a ``predicted`` value to ``target_df``: the mean for each row's hour of day plus the local deviation.

    Deviations are averaged over nested grid cells. Cells with few readings are shrunk toward their parent cell.
    """
    hour_expr = f"int(pmod(floor(unix_micros({time_column}) / 3600e6), 24))"
    observations = training_df.selectExpr(
        "x", "y", f"{hour_expr} AS hour", f"double({value_column}) AS value"
    ).dropna()
    staged = stage(observations, largest="coalesce(max(abs(value)), 1)")
    scale = double(math.ldexp(0.5, math.frexp(staged.metrics["largest"])[1]))
    readings = staged.rows.withColumn(
        "value", F.expr(f"CAST(value / {scale} AS {_EXACT_DECIMAL_TYPE})")
    )
    means = dict(readings.rollup("hour").agg(F.avg("value")).collect())
    baseline = doubles(
        means.get(hour_of_day, means.get(None, 0)) for hour_of_day in range(24)
    )

    sizes = F.explode(F.lit(list(_CELL_SIZES))).alias("_size")
    cell_columns = {
        "_column": F.expr("floor(x / _size)"),
        "_row": F.expr("floor(y / _size)"),
    }
    cells = (
        readings.select("*", sizes)
        .withColumns(cell_columns)
        .groupBy("_size", *cell_columns)
    )
    deviations = stage(
        cells.agg(
            F.expr(
                f"sum(value - CAST({baseline}[hour] AS {_EXACT_DECIMAL_TYPE})) AS _sum"
            ),
            F.count("*").alias("_n"),
        )
    )

    estimated = target_df.withColumn("_deviation", F.lit(0.0))
    for size in _CELL_SIZES:
        with_cell = estimated.withColumn("_size", F.lit(size)).withColumns(cell_columns)
        joined = lookup_join(with_cell, deviations, ["_size", *cell_columns], "left")
        smoothed = f"coalesce((_sum + {_PRIOR_WEIGHT} * _deviation) / (_n + {_PRIOR_WEIGHT}), _deviation) AS _deviation"
        estimated = joined.selectExpr(*target_df.columns, smoothed)
    return estimated.selectExpr(
        *target_df.columns,
        f"({baseline}[{hour_expr}] + _deviation) * {scale} AS predicted",
    )
