"""The fraud model: scaler and random forest as one saveable pipeline.

The forest learns on standardized features (and on synthetic minority rows
made in that space); the saved ``PipelineModel`` starts with the fitted
scaler, so it scores raw payment rows directly.  Its input signature (name,
type, required flag) is saved beside it and checked before scoring.
Spark ships the fitted model to the executors, so scoring is a narrow,
shuffle-free map over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.scaling import PopulationStandardScalerModel
from cardwatch.operators.trees import PROBABILITY, ForestModel, grow_forest
from cardwatch.schema import LABEL, MODEL_FEATURES

TREES = 150
FOREST_SEED = 42
MAX_DEPTH = 12
MAX_BINS = 64
THRESHOLD = 0.5
_SCALED = "_scaled_"


def fit_forest(rows: DataFrame, trees: int = TREES, seed: int = FOREST_SEED, max_depth: int = MAX_DEPTH,
               max_bins: int = MAX_BINS, weight_col: str = "weight", label: str = LABEL,
               features: Sequence[str] = MODEL_FEATURES) -> ForestModel:
    """Gini trees on bootstrap samples with square-root feature sampling."""
    return grow_forest(rows, features, label, weight_col, trees, seed, max_depth, max_bins)


def scoring_pipeline(scaler: PopulationStandardScalerModel, forest: ForestModel,
                     features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Raw features → scaled copies → forest."""
    scaled = [f"{_SCALED}{c}" for c in features]
    stage = PopulationStandardScalerModel(
        inputCols=list(features),
        means=scaler.getOrDefault(scaler.means),
        stds=scaler.getOrDefault(scaler.stds),
        outputCols=scaled,
    )
    return PipelineModel(stages=[stage, ForestModel(scaled, forest.trees)])


def score(model: PipelineModel, df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add ``probability`` of fraud and ``prediction`` (1 when above 0.5); null where a feature is missing."""
    complete = F.lit(True)
    for c in features:
        v = F.col(c).cast("double")
        complete = complete & v.isNotNull() & ~F.isnan(v)
    out = model.transform(df.withColumn("_complete", complete))
    scaled = [f"{_SCALED}{c}" for c in features]
    return (
        out.withColumn("probability", F.when(F.col("_complete"), F.col(PROBABILITY)))
        .withColumn("prediction", F.when(F.col("_complete"), (F.col(PROBABILITY) > THRESHOLD).cast("long")))
        .drop("_complete", PROBABILITY, *scaled)
    )


# --------------------------------------------------------------------------- signature

def signature_rows(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """role, position, column_name, spark_type and required (no nulls in the data) per model column."""
    cols = [(f, "input", i + 1) for i, f in enumerate(features)] + [(label, "output", 1)]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, (c, _, _) in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(role).alias("role"),
            F.lit(pos).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString().lower()).alias("spark_type"),
            (F.col(f"_n{i}") == 0).alias("required"),
        )
        for i, (c, role, pos) in enumerate(cols)
    ]
    return nulls.select(F.inline(F.array(*entries)))


def save_model(model: PipelineModel, signature: DataFrame, path: str) -> None:
    model.write().overwrite().save(f"{path}/model")
    signature.coalesce(1).write.mode("overwrite").json(f"{path}/signature")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    model = PipelineModel.load(f"{path}/model")
    signature = spark.read.schema(
        "role string, position int, column_name string, spark_type string, required boolean"
    ).json(f"{path}/signature")
    return model, signature


def conform_to_signature(df: DataFrame, signature_inputs: list[tuple[str, str]]) -> DataFrame:
    """Cast the model's inputs to their saved types; a missing input is an error."""
    missing = [name for name, _ in signature_inputs if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks model columns {missing}")
    return df.withColumns({name: F.col(name).cast(dtype) for name, dtype in signature_inputs})
