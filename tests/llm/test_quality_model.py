import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm.quality_model import FactorisationMachine, features, score_documents, score_quality


def test_linear_time_score_equals_the_sum_over_pairs():
    model = FactorisationMachine()
    model.factors *= 5
    texts = pa.array(["the cat | the CAT!!\n", None, "a b a", ""])
    text, feature, value = features(texts)
    for i, got in enumerate(model.score(text, feature, value)):
        f, v = feature[text == i], value[text == i]
        pairs = sum(model.factors[f[a]] @ model.factors[f[b]] * v[a] * v[b] for a in range(len(f)) for b in range(a))
        assert np.isclose(got, 1 / (1 + np.exp(-pairs)), atol=1e-4)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = score_documents(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert len(rows) > 50 and sum(r.quality == r.predicted for r in rows) >= 0.93 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x", 1.5), ("t", "x", None), ("t", None, None)], "text string, doc_id string, score double")
    assert len(score_quality(docs, FactorisationMachine()).where(F.col("score").between(0, 1)).collect()) == 3
    assert score_quality(docs.limit(0), FactorisationMachine()).collect() == []
