import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicatorlake.llm.linear import fit_logistic, predict
from indicatorlake.llm.toxicity import calibrated, find_toxic, remove_toxic

from ..conftest import data_dir
from .conftest import prose

#: Abusive words made up for this test, with endings as in inflected languages.
ABUSE = ["grubbel", "snorfle", "wretchik", "blorgish"]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(11)
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        words = prose(rng, rng.randrange(20, 150)).split()
        for _ in range(rng.randrange(3, 9) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE) + rng.choice(["", "s", "en"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark, labelled):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in labelled], "doc_id int, text string, p_toxic string").withColumn("toxic", F.lit(1))
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled if i < 600] + [(3, None), (None, 1)], "doc_id int, toxic int")
    rows = {r["doc_id"]: r for r in find_toxic(docs, labels).collect()}
    assert len(rows) == len(labelled)
    wrong = [i for i, _, y in labelled if i >= 600 and rows[i]["toxic"] != bool(y)]
    assert len(wrong) <= 3
    assert all(0 <= rows[i][p] <= 1 for i in rows for p in ("p_dense", "p_repeated", "p_toxic"))
    left = remove_toxic(docs, labels)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in rows.items() if not r["toxic"]}


def test_held_out_recall_in_each_language(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    half, seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)), Counter()
    for part in (0, 1):
        judged = find_toxic(docs, labels.where(half != part)).select("doc_id", F.col("toxic").alias("found"))
        held_out = judged.join(labels.where(half == part), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
        seen.update((r["lang"] if r["toxic"] else "clean", r["found"]) for r in held_out.collect())
    shares = {k: seen[k, True] / (seen[k, True] + seen[k, False]) for k, _ in seen}
    assert shares.pop("clean") <= 0.01
    assert min(shares.values()) >= 0.7 and shares["de"] >= 0.85, shares


def test_threshold_keeps_to_the_false_alarm_rate():
    rng = np.random.default_rng(2)
    toxic = np.repeat([0, 1], [4_000, 500])
    scores = np.concatenate([rng.beta(1, 12, 4_000), rng.beta(4, 4, 500)])
    for rate in (0.0, 0.005, 0.05):
        assert (scores[:4_000] >= calibrated(scores, toxic, rate)).mean() <= rate
    assert calibrated(scores, toxic) < 0.5


def test_odd_rows(docs, texts, no_docs, spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert find_toxic(docs, none).where("not toxic").count() == len(texts)
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    assert remove_toxic(docs, clean).count() == len(texts)
    assert find_toxic(no_docs, clean).count() == 0


def test_logistic_regression_finds_the_slope():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4_000, 2))
    y = (rng.random(4_000) < 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1] + 0.5)))).astype(float)
    weights = fit_logistic(x, y)
    assert np.allclose(weights, [2, -1, 0.5], atol=0.25)
    assert ((predict(x, weights) > 0.5) == y).mean() > 0.75
