from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import metrics, prepare
from cardwatch.operators.scaling import PopulationStandardScaler
from cardwatch.plans import training as T
from cardwatch.schema import MODEL_FEATURES
from oracle import assert_same, duck

CASES = [
    ("stratified_split", T.stratified_split, T.STRATIFIED_SPLIT_SQL),
    ("scaler_fit", T.scaler_fit, T.SCALER_FIT_SQL),
    ("scaler_transform", T.scaler_transform, T.SCALER_TRANSFORM_SQL),
    ("minority_knn", T.minority_knn, T.MINORITY_KNN_SQL),
    ("balanced_class_weights", T.balanced_class_weights, T.BALANCED_CLASS_WEIGHTS_SQL),
    ("infer_signature", T.infer_signature, T.INFER_SIGNATURE_SQL),
    ("signature_validation", T.signature_validation, T.SIGNATURE_VALIDATION_SQL),
    ("ingest_payments", T.ingest_payments, T.INGEST_PAYMENTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, query, sql):
    for d in (mid_dir, odd_dir):
        assert_same(query(spark, d), duck(d, sql), rel=1e-9)


def test_split_ignores_partitioning(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/payments.parquet").dropDuplicates(["row_id"])
    a = {r.row_id: r.split for r in prepare.stratified_split(rows).collect()}
    b = {r.row_id: r.split for r in prepare.stratified_split(rows.repartition(7, "amt")).collect()}
    assert a == b


def test_small_balanced_preprocess_case(spark):
    # six balanced rows: four train, two test, both balanced; oversampling adds nothing
    rows = spark.createDataFrame(
        [(i, float(i), float(i + 4), i % 2) for i in range(1, 7)], "row_id long, col1 double, col2 double, is_fraud long"
    )
    split = prepare.stratified_split(rows).groupBy("is_fraud", "split").count().collect()
    assert {(r.is_fraud, r.split): r["count"] for r in split} == {(0, "train"): 2, (0, "test"): 1,
                                                                   (1, "train"): 2, (1, "test"): 1}
    scaled = PopulationStandardScaler(inputCols=["col1", "col2"]).fit(rows).transform(rows)
    synthetic, neighbours, _ = T.oversample(scaled, features=["col1", "col2"])
    assert synthetic.count() == 0 and neighbours.count() == 0
    assert "is_fraud" not in scaled.drop("is_fraud").columns


def test_scaler_population_std(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 7)], "x double")
    row = PopulationStandardScaler(inputCols=["x"]).fit_stats(df).first()
    assert row.std == pytest.approx(1.707825, rel=1e-6)


def test_smote_rows_lie_between_parents(spark, mid_dir):
    synthetic = T.smote_oversample(spark, mid_dir).toPandas()
    rows = spark.read.parquet(f"{mid_dir}/payments.parquet").dropDuplicates(["row_id"])
    scaled = PopulationStandardScaler(inputCols=MODEL_FEATURES).fit(rows).transform(rows)
    usable = prepare.model_rows(scaled)
    n0 = usable.where("is_fraud = 0").count()
    n1 = usable.where("is_fraud = 1").count()
    assert len(synthetic) == n0 - n1
    assert list(synthetic.synthetic_id.sort_values()) == list(range(1, n0 - n1 + 1))
    points = usable.where("is_fraud = 1").select("row_id", *MODEL_FEATURES).toPandas().set_index("row_id")
    knn = T.minority_knn(spark, mid_dir).toPandas()
    pairs = set(zip(knn.row_id, knn.neighbour_row_id))
    for rec in synthetic.head(300).itertuples():
        assert (rec.base_row_id, rec.neighbour_row_id) in pairs
        assert 0 <= rec.gap < 1
        base, nb = points.loc[rec.base_row_id], points.loc[rec.neighbour_row_id]
        for c in MODEL_FEATURES:
            assert getattr(rec, c) == pytest.approx(base[c] + rec.gap * (nb[c] - base[c]), rel=1e-9, abs=1e-9)
    again = T.smote_oversample(spark, mid_dir).toPandas()
    assert again.sort_values("synthetic_id").equals(synthetic.sort_values("synthetic_id"))


@pytest.mark.parametrize("cell_rows", [1024, 16])
def test_exact_neighbours_on_made_up_points_with_ties(spark, cell_rows):
    rng = np.random.default_rng(11)
    pts = np.round(rng.normal(size=(120, 3)), 1)  # coarse values force distance ties
    pts[:10] = pts[0]  # a block of identical points
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "row_id long, _vec array<double>")
    got = prepare.exact_neighbours(df, k=5, cell_rows=cell_rows).toPandas()
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(1))
        want = sorted((d[j], j) for j in range(len(pts)) if j != i)[:5]
        mine = got[got.row_id == i].sort_values("rank")
        assert mine.neighbour_row_id.tolist() == [j for _, j in want]


def _accepts(result) -> None:
    """Quality floors, which apply once the test split holds at least 50 frauds."""
    if result.test_positives >= 50:
        assert result.roc_auc >= 0.85
        assert result.recall >= 0.5


def test_model_quality_at_larger_scale(spark):
    import os

    from oracle import data_root

    result = T.train_fraud_model(spark, os.path.join(data_root(), "sf0.1")).first()
    assert result.test_positives >= 50
    _accepts(result)


def test_model_quality_and_roundtrip(spark, mid_dir):
    result = T.train_fraud_model(spark, mid_dir).first()
    _accepts(result)
    assert result.train_rows % 2 == 0
    pairs = T.model_roundtrip(spark, mid_dir)
    differ = pairs.where(
        ~F.col("prediction").eqNullSafe(F.col("reloaded_prediction"))
        | ~F.col("probability").eqNullSafe(F.col("reloaded_probability"))
    )
    assert differ.count() == 0


def test_batch_score_rules(spark, mid_dir):
    scored = T.batch_score_transactions(spark, mid_dir)
    bad = scored.where(
        (F.col("prediction") != (F.col("probability") > 0.5).cast("long"))
        | (F.col("probability") < 0) | (F.col("probability") > 1)
    )
    assert bad.count() == 0
    raw = spark.read.parquet(f"{mid_dir}/payments.parquet").dropDuplicates(["row_id"])
    missing = raw.where(" OR ".join(f"{c} IS NULL" for c in MODEL_FEATURES)).select("row_id")
    nulls = scored.join(missing, "row_id").where("prediction IS NOT NULL OR probability IS NOT NULL")
    assert nulls.count() == 0
    auc = metrics.roc_auc(scored.where("probability IS NOT NULL"), score="probability").first().auc
    assert auc >= 0.85


def test_neighbours_of_copies_and_of_no_points(spark):
    schema = "row_id long, _vec array<double>"
    copies = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(40)] + [(40, [1.0, 3.0])], schema)
    got = prepare.exact_neighbours(copies, k=3, cell_rows=2).toPandas()
    for i, near in got.sort_values("rank").groupby("row_id"):
        assert near.neighbour_row_id.tolist() == [j for j in range(5) if j != i][:3]
    assert len(got) == 41 * 3
    assert prepare.exact_neighbours(copies.limit(0)).count() == 0
