"""Training, saving and using the fraud model.

The training job is the usual recipe for a rare class: exact repeats once, rows
breaking the model signature left out, an exact stratified 80/20 split,
standard scaling fitted on the training split, SMOTE on the training split
only, balanced class weights, a 150-tree random forest, evaluation on the
untouched test split, and a saved scaler-and-forest model with its signature.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import forest, metrics, prepare
from cardwatch.operators.columns import lowercase_columns
from cardwatch.operators.scaling import PopulationStandardScaler
from cardwatch.plans.common import distinct_payments, payments, score_requests
from cardwatch.schema import LABEL, MODEL_FEATURES, PAYMENTS_SCHEMA
from cardwatch.session import checkpoint_root, ensure_checkpoint_dir, work_path
from cardwatch.sources.models import next_version, put_in_use, version_in_use, version_path
from cardwatch.sources.tables import read_payments_csv


@dataclass
class TrainedModel:
    model: PipelineModel
    metrics: DataFrame
    path: str | None = None


def declared_payments(df: DataFrame) -> DataFrame:
    """Lower-cased names (clashes rejected) and the declared payment types, in table order."""
    df = lowercase_columns(df)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAYMENTS_SCHEMA.fields])


def training_rows(df: DataFrame) -> DataFrame:
    """One row per row_id that satisfies the model signature."""
    return prepare.model_rows(declared_payments(df).dropDuplicates(["row_id"]))


def _class_sizes(df: DataFrame) -> dict[int, int]:
    return {r[LABEL]: r["n"] for r in df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}


def oversample(scaled: DataFrame, k: int = prepare.NEIGHBOURS, seed: int = prepare.SMOTE_SEED,
               features=MODEL_FEATURES) -> tuple[DataFrame, DataFrame, int]:
    """SMOTE rows for the smaller class of a scaled 0/1 table: (synthetic rows, neighbours, minority label)."""
    sizes = _class_sizes(scaled)
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    minority_label = 1 if n1 <= n0 else 0
    needed = abs(n0 - n1)
    spark = scaled.sparkSession
    empty_nb = spark.createDataFrame([], "row_id long, rank int, neighbour_row_id long, distance double")
    if needed == 0:
        return prepare.smote(scaled, empty_nb, 0, features=features), empty_nb, minority_label
    minority = scaled.where(F.col(LABEL) == minority_label)
    points = minority.select("row_id", prepare.feature_vector(features).alias("_vec"))
    neighbours = prepare.exact_neighbours(points, k=k).checkpoint()
    return prepare.smote(minority, neighbours, needed, seed=seed, features=features), neighbours, minority_label


class FraudClassifier(Estimator):
    """Scaling, oversampling, class weights and forest as one stage that is fitted on labelled payments.

    All of them are fitted on the rows given to ``fit`` alone, so cross-validation never lets a held-out fold
    into them.  The fitted model scales and scores; it makes no rows.  The rows need a unique ``row_id``.
    A class of a single row has no neighbours to make rows between: then its weight alone makes up for its size.
    """

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    max_depth = Param(Params._dummy(), "max_depth", "depth limit of the trees", TypeConverters.toInt)
    max_bins = Param(Params._dummy(), "max_bins", "split candidates of a feature", TypeConverters.toInt)
    smote_seed = Param(Params._dummy(), "smote_seed", "seed of the synthetic rows", TypeConverters.toInt)
    forest_seed = Param(Params._dummy(), "forest_seed", "seed of the forest", TypeConverters.toInt)

    def __init__(self, **settings: int):
        super().__init__()
        self._setDefault(trees=forest.TREES, max_depth=forest.MAX_DEPTH, max_bins=forest.MAX_BINS,
                         smote_seed=prepare.SMOTE_SEED, forest_seed=forest.FOREST_SEED)
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        scaler = PopulationStandardScaler(inputCols=MODEL_FEATURES).fit(dataset)
        scaled = scaler.transform(dataset).select("row_id", *MODEL_FEATURES, LABEL)
        balanced = scaled.drop("row_id")
        if min(_class_sizes(scaled).values()) > 1:
            synthetic, _, minority_label = oversample(scaled, seed=self.getOrDefault("smote_seed"))
            balanced = balanced.unionByName(
                synthetic.select(*MODEL_FEATURES, F.lit(minority_label).cast("long").alias(LABEL)))
        weights = prepare.class_weights(balanced).select(LABEL, "weight")
        weighted = balanced.join(F.broadcast(weights), LABEL)  # one row per class
        settings = [self.getOrDefault(name) for name in ("trees", "forest_seed", "max_depth", "max_bins")]
        # the forest reads its input twice (split candidates, then binning); write it once
        return forest.scoring_pipeline(scaler, forest.fit_forest(weighted.checkpoint(), *settings))


def held_out_metrics(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """One row: test_rows, test_positives and the quality of ``model`` on labelled rows it has not seen."""
    scored = forest.score(model, held_out).select(LABEL, "prediction", "probability").checkpoint()
    return metrics.binary_metrics(scored).select(
        F.col("n").alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_positives"),
        "accuracy", "precision", "recall", "f1",
        metrics.roc_auc(scored, score="probability").select("auc").scalar().alias("roc_auc"),
    )


def split_payments(spark: SparkSession, raw: DataFrame, seed: int = prepare.SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test rows: the model's columns of the usable payments, 80/20 in each class."""
    ensure_checkpoint_dir(spark)
    rows = training_rows(raw).select("row_id", *MODEL_FEATURES, LABEL).checkpoint()
    split = prepare.stratified_split(rows, seed=seed).checkpoint()  # the steps of training read it again and again
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def train(spark: SparkSession, raw: DataFrame, split_seed: int = prepare.SPLIT_SEED, **settings: int) -> TrainedModel:
    """Fit the scaler-and-forest model and evaluate it on the held-out split.

    ``settings`` are those of :class:`FraudClassifier`.  ``train_rows`` counts the rows after
    oversampling, which makes both classes as large as the larger one.
    """
    train_part, test_part = split_payments(spark, raw, split_seed)
    sizes = _class_sizes(train_part)
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 2:
        raise ValueError("training needs at least two rows of each class")
    model = FraudClassifier(**settings).fit(train_part)
    result = held_out_metrics(model, test_part).select(
        F.lit(2 * max(sizes.values())).cast("long").alias("train_rows"), "*")
    return TrainedModel(model=model, metrics=result.checkpoint())


def train_and_save(spark: SparkSession, raw: DataFrame, path: str, run_table: str | None = None,
                   **params) -> TrainedModel:
    """Train, save model and signature under ``path`` and append metrics and parameters to a run table."""
    trained = train(spark, raw, **params)
    save_trained(trained, forest.signature_rows(declared_payments(raw)), path, run_table, **params)
    return trained


def save_trained(trained: TrainedModel, signature: DataFrame, path: str, run_table: str | None = None,
                 **params) -> None:
    """Save a model with its signature and metrics under ``path``; add a row to the run table, if one is named."""
    forest.save_model(trained.model, signature, path)
    trained.metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    if run_table:
        settings = {"trees": forest.TREES, "max_depth": forest.MAX_DEPTH, "max_bins": forest.MAX_BINS}
        settings.update(params)
        run = trained.metrics.select(
            F.current_timestamp().alias("run_at"),
            F.lit(path).alias("model_path"),
            F.create_map(*[x for k, v in settings.items() for x in (F.lit(k), F.lit(str(v)))]).alias("params"),
            "*",
        )
        run.write.mode("append").parquet(run_table)
    trained.path = path


def model_address(spark: SparkSession, data_dir: str) -> str:
    """Where the model versions for a data folder's payments are kept; other files or settings, another place."""
    files = payments(spark, data_dir).select(
        "_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("double")
    ).distinct().collect()
    state = (sorted(map(tuple, files)), forest.TREES, forest.MAX_DEPTH, forest.MAX_BINS)
    return f"{checkpoint_root(spark)}/models/payments-{hashlib.sha1(repr(state).encode()).hexdigest()[:16]}"


def train_next_version(spark: SparkSession, raw: DataFrame, address: str) -> TrainedModel:
    """Train on ``raw`` and put the result in use at ``address``; versions before it stay as they are."""
    version = next_version(spark, address)
    trained = train_and_save(spark, raw, version_path(address, version), run_table=f"{checkpoint_root(spark)}/runs")
    put_in_use(spark, address, version)
    return trained


def train_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    """Train on the payments as they are now and put the model in use for the scoring jobs."""
    return train_next_version(spark, payments(spark, data_dir), model_address(spark, data_dir))


def ensure_address(spark: SparkSession, data_dir: str) -> str:
    """The address of the model for the payments as they are now, trained first when there is none."""
    address = model_address(spark, data_dir)
    if version_in_use(spark, address) is None:
        train_model(spark, data_dir)
    return address


def ensure_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the model version in use."""
    address = ensure_address(spark, data_dir)
    return version_path(address, version_in_use(spark, address))


def train_from_csv(spark: SparkSession, csv_path: str, model_path: str) -> DataFrame:
    """Train on a headed CSV export of the payments, whose first column is the row number; one row of metrics.

    ``csv_path`` is a file or a folder of files with the same columns.
    """
    ensure_checkpoint_dir(spark)
    raw = read_payments_csv(spark, csv_path).checkpoint()
    trained = train_and_save(spark, raw, model_path)
    return trained.metrics.select(F.lit(raw.count()).cast("long").alias("csv_rows"), "*")


# --------------------------------------------------------------------------- queries

def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fraud model; one row of held-out metrics."""
    return train_model(spark, data_dir).metrics


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of distinct payments keeping each class's share."""
    rows = distinct_payments(spark, data_dir)
    return prepare.stratified_split(rows).select("row_id", LABEL, "split")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each model feature."""
    return PopulationStandardScaler(inputCols=MODEL_FEATURES).fit_stats(distinct_payments(spark, data_dir))


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine features of every distinct payment standardized by the fitted scaler."""
    rows = distinct_payments(spark, data_dir)
    model = PopulationStandardScaler(inputCols=MODEL_FEATURES).fit(rows)
    return model.transform(rows).select("row_id", LABEL, *MODEL_FEATURES)


def _scaled_fraud_points(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_payments(spark, data_dir)
    scaled = PopulationStandardScaler(inputCols=MODEL_FEATURES).fit(rows).transform(rows)
    fraud = prepare.model_rows(scaled).where(F.col(LABEL) == 1)
    return fraud.select("row_id", prepare.feature_vector().alias("_vec"))


def minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest fraudulent neighbours of every fraudulent payment, exactly."""
    ensure_checkpoint_dir(spark)
    return prepare.exact_neighbours(_scaled_fraud_points(spark, data_dir))


def minority_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most of the nearest fraudulent neighbours of every fraudulent payment, for very many of them."""
    ensure_checkpoint_dir(spark)
    return prepare.approx_neighbours(_scaled_fraud_points(spark, data_dir))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic fraudulent rows that balance the scaled classes."""
    ensure_checkpoint_dir(spark)
    rows = distinct_payments(spark, data_dir)
    scaled = PopulationStandardScaler(inputCols=MODEL_FEATURES).fit(rows).transform(rows)
    usable = prepare.model_rows(scaled).select("row_id", *MODEL_FEATURES, LABEL)
    synthetic, _, _ = oversample(usable)
    return synthetic


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each class inversely proportional to its size."""
    return prepare.class_weights(distinct_payments(spark, data_dir))


def infer_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and required flag of the model's inputs and output."""
    return forest.signature_rows(payments(spark, data_dir))


def signature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments that break the model signature, with the failing columns."""
    return prepare.signature_failures(distinct_payments(spark, data_dir))


def ingest(spark: SparkSession, raw: DataFrame, clean_path: str | None = None,
           quarantine_path: str | None = None) -> DataFrame:
    """Declared schema, exact repeats once, signature failures quarantined; returns the clean rows."""
    typed = declared_payments(raw).dropDuplicates(["row_id"])
    failed = prepare.failed_columns(typed)
    marked = typed.withColumn("_failed", failed)
    clean = marked.where(F.size("_failed") == 0).drop("_failed")
    if quarantine_path:
        marked.where(F.size("_failed") > 0).withColumnRenamed("_failed", "failed_columns").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    if clean_path:
        clean.write.mode("overwrite").parquet(clean_path)
        return clean.sparkSession.read.parquet(clean_path)
    return clean


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments into a clean training table, quarantining rows that break the signature."""
    out = work_path(spark, "ingest")
    return ingest(spark, payments(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's size and the importance of each feature."""
    fitted = train_model(spark, data_dir).model.stages[-1]
    importances = fitted.featureImportances.toArray().tolist()
    rows = [
        (i + 1, name, float(importances[i]), fitted.getNumTrees, fitted.totalNumNodes)
        for i, name in enumerate(MODEL_FEATURES)
    ]
    return spark.createDataFrame(rows, "position int, feature string, importance double, trees int, total_nodes int")


def batch_score(spark: SparkSession, rows: DataFrame, model_path: str, out_path: str | None = None) -> DataFrame:
    """Score rows with a saved model after checking them against its signature."""
    model, signature = forest.load_model(spark, model_path)
    inputs = [(r.column_name, r.spark_type) for r in signature.where("role = 'input'").orderBy("position").collect()]
    scored = forest.score(model, forest.conform_to_signature(rows, inputs))
    if out_path:
        scored.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return scored


def batch_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct payment scored with the saved model: predicted class and fraud probability."""
    path = ensure_model(spark, data_dir)
    scored = batch_score(spark, distinct_payments(spark, data_dir), path, work_path(spark, "scored"))
    return scored.select("row_id", "trans_num", LABEL, "prediction", "probability")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the fitted model next to those of its saved copy, reloaded in a new session."""
    original = train_model(spark, data_dir).model
    copy_path = work_path(spark, "model-copy")
    forest.save_model(original, forest.signature_rows(payments(spark, data_dir)), copy_path)
    first = forest.score(original, distinct_payments(spark, data_dir)).select("row_id", "prediction", "probability")

    fresh = spark.newSession()
    reloaded, _ = forest.load_model(fresh, copy_path)
    again = forest.score(reloaded, distinct_payments(fresh, data_dir)).select(
        "row_id",
        F.col("prediction").alias("reloaded_prediction"),
        F.col("probability").alias("reloaded_probability"),
    )
    handover = f"{copy_path}-scores"
    again.write.mode("overwrite").parquet(handover)
    return first.join(spark.read.parquet(handover), "row_id")


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every scoring request row with the predicted class as text, or an error."""
    from cardwatch.operators import requests

    path = ensure_model(spark, data_dir)
    model, _ = forest.load_model(spark, path)
    named = requests.request_errors(requests.named_rows(score_requests(spark, data_dir)))
    scored = forest.score(model, named)
    return scored.select(
        "request_id", "row_pos", "error",
        F.when(F.col("error").isNull(), F.col("prediction").cast("string")).alias("is_a_fraud"),
    )


OUTLIER_COLUMNS = ("lat", "long", "merch_lat", "merch_long")


def clean_missing_outliers(spark: SparkSession, data_dir: str, iqr_factor: float = 3.0,
                           outlier_columns: tuple[str, ...] = OUTLIER_COLUMNS) -> DataFrame:
    """Labelled payments with missing measures filled by the median and far outliers dropped.

    Card numbers, zips and times are no measures: they keep their values, missing ones too.

    Medians and quartiles are approximate (mergeable sketches, one pass).  A
    row is dropped when one of ``outlier_columns`` (coordinates; not the
    identifier-like card number, zip or time, nor heavy-tailed city sizes) lies beyond ``iqr_factor``
    interquartile ranges outside the quartiles; fraud rows are always kept, so
    the rare class is not thinned out further.
    """
    from pyspark.ml.feature import Imputer

    rows = declared_payments(payments(spark, data_dir)).dropDuplicates(["row_id"]).where(F.col(LABEL).isin(0, 1))
    measures = [c for c in MODEL_FEATURES if c not in ("cc_num", "zip", "unix_time")]
    doubles = rows.withColumns({c: F.col(c).cast("double") for c in measures})
    filled = Imputer(inputCols=measures, outputCols=measures, strategy="median").fit(doubles).transform(doubles)
    filled = filled.withColumns({c: F.col(c).cast(rows.schema[c].dataType) for c in measures})
    bounds = filled.agg(*[F.percentile_approx(c, [0.25, 0.75], 10000).alias(f"_q_{c}") for c in outlier_columns])
    keep = F.col(LABEL) == 1
    inside = F.lit(True)
    for c in outlier_columns:
        q = bounds.select(f"_q_{c}").scalar()
        spread = q[1] - q[0]
        inside = inside & F.col(c).between(q[0] - iqr_factor * spread, q[1] + iqr_factor * spread)
    return filled.where(keep | inside)


def hyperparameter_search(spark: SparkSession, data_dir: str, folds: int = 3,
                          grid: tuple[tuple[int, int], ...] = ((20, 8), (50, 12))) -> DataFrame:
    """Cross-validated ROC AUC of each (trees, depth); the best one's model, fitted on all rows, is saved.

    Folds come from a hash of row_id, and scaling and oversampling are fitted inside each of them.
    """
    ensure_checkpoint_dir(spark)
    rows = training_rows(payments(spark, data_dir)).select("row_id", *MODEL_FEATURES, LABEL).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit("fold"), "row_id"), F.lit(folds)).cast("int")).checkpoint()
    classifier = FraudClassifier()
    search = CrossValidator(
        estimator=classifier, numFolds=folds, foldCol="fold", parallelism=len(grid),
        estimatorParamMaps=[{classifier.trees: trees, classifier.max_depth: depth} for trees, depth in grid],
        evaluator=BinaryClassificationEvaluator(rawPredictionCol=forest.PROBABILITY, labelCol=LABEL)).fit(rows)
    path = work_path(spark, "best-model")
    forest.save_model(search.bestModel, forest.signature_rows(declared_payments(payments(spark, data_dir))), path)
    best = max(range(len(grid)), key=search.avgMetrics.__getitem__)
    return spark.createDataFrame(
        [(*grid[i], float(search.avgMetrics[i]), float(search.stdMetrics[i]), folds, i == best, path if i == best else None)
         for i in range(len(grid))],
        "trees int, max_depth int, mean_auc double, std_auc double, folds int, best boolean, model_path string")


# --------------------------------------------------------------------------- the same results in SQL

_DISTINCT = "(SELECT DISTINCT * FROM payments)"
_FEATURE_LIST = ", ".join(MODEL_FEATURES)

SCALER_FIT_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS std "
    f"FROM {_DISTINCT}"
    for i, c in enumerate(MODEL_FEATURES)
)

SCALER_TRANSFORM_SQL = f"""
WITH d AS {_DISTINCT}, s AS (
  SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS s_{c}" for c in MODEL_FEATURES)}
  FROM d)
SELECT row_id, is_fraud, {", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}" for c in MODEL_FEATURES)}
FROM d, s
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT is_fraud, count(*) AS n_rows FROM {_DISTINCT} WHERE is_fraud IN (0, 1) GROUP BY 1)
SELECT is_fraud, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows)::DOUBLE AS weight FROM c
"""

INFER_SIGNATURE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'input' AS role, {i + 1} AS position, '{c}' AS column_name, "
        f"lower(typeof(any_value({c}))) AS spark_type, count(*) FILTER (WHERE {c} IS NULL) = 0 AS required "
        f"FROM payments"
        for i, c in enumerate(MODEL_FEATURES)
    ]
    + [
        "SELECT 'output', 1, 'is_fraud', lower(typeof(any_value(is_fraud))), "
        "count(*) FILTER (WHERE is_fraud IS NULL) = 0 FROM payments"
    ]
)

_DOUBLE_FEATURES = {"amt", "lat", "long", "merch_lat", "merch_long"}

SIGNATURE_VALIDATION_SQL = f"""
WITH d AS {_DISTINCT},
f AS (
  SELECT row_id, trans_num,
         list_filter([{", ".join(
             f"CASE WHEN {c} IS NULL{f' OR isnan({c})' if c in _DOUBLE_FEATURES else ''} THEN '{c}' END"
             for c in MODEL_FEATURES)},
                      CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'is_fraud' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM d)
SELECT * FROM f WHERE len(failed) > 0
"""

INGEST_PAYMENTS_SQL = f"""
SELECT * FROM {_DISTINCT}
WHERE {" AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _DOUBLE_FEATURES else "") for c in MODEL_FEATURES)}
  AND is_fraud IN (0, 1)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT row_id, is_fraud FROM payments),
c AS (SELECT is_fraud, count(*) AS n FROM d GROUP BY 1),
t AS (SELECT CAST(ceil(0.2 * sum(n)) AS HUGEINT) AS tt, sum(n) AS m FROM c),
q0 AS (SELECT c.is_fraud, (c.n * tt) // m AS base, (c.n * tt) % m AS rest, tt FROM c, t),
q AS (SELECT is_fraud,
             base + CASE WHEN row_number() OVER (ORDER BY rest DESC, is_fraud ASC NULLS LAST)
                              <= tt - sum(base) OVER () THEN 1 ELSE 0 END AS quota
      FROM q0),
r AS (SELECT d.*, row_number() OVER (PARTITION BY d.is_fraud ORDER BY md5('42:' || CAST(d.row_id AS VARCHAR)), d.row_id) AS rk
      FROM d)
SELECT r.row_id, r.is_fraud, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.is_fraud IS NOT DISTINCT FROM q.is_fraud
"""

MINORITY_KNN_SQL = f"""
WITH d AS {_DISTINCT},
s AS (SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS s_{c}" for c in MODEL_FEATURES)} FROM d),
z AS (SELECT row_id, {", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}" for c in MODEL_FEATURES)}
      FROM d, s
      WHERE is_fraud = 1 AND {" AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES)}),
p AS (SELECT a.row_id, b.row_id AS neighbour_row_id,
             sqrt({" + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in MODEL_FEATURES)}) AS distance
      FROM z a JOIN z b ON a.row_id <> b.row_id),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id) AS rank FROM p)
SELECT row_id, CAST(rank AS INTEGER) AS rank, neighbour_row_id, distance FROM r WHERE rank <= 5
"""
