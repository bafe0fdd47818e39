"""Toxicity categories of documents by a chain of linear models."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.linear import fit_logistic, folds, predict
from indicatorlake.llm.tables import map_texts

#: Labelled documents that the models are fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Terms that the models read: those most tied to toxic texts.
TERMS = 256
#: Letters of a word's stem, which stands for its inflected forms.
STEM = 5
FOLDS = 4
#: Share of clean documents that the verdict may reject, by predictions for documents that a model was not fitted on.
FALSE_ALARMS = 0.005
#: The chain's order. Each model reads the probabilities of those before it, so the verdict, last, weighs all.
CATEGORIES = ("dense", "repeated", "toxic")
WORD = re.compile(r"\w+")


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-cased words of a text, and their stems marked by ``^``."""
    words = set(WORD.findall((text or "").lower()))
    return words | {"^" + w[:STEM] for w in words if len(w) >= STEM}


@dataclass
class Chain:
    """Linear models in order; each reads term presence and all earlier probabilities."""

    terms: list[str]
    categories: tuple[str, ...]
    weights: list[np.ndarray]
    threshold: float = 0.5  # of the last category

    def presence(self, texts: list) -> np.ndarray:
        place = {t: i for i, t in enumerate(self.terms)}
        x = np.zeros((len(texts), len(self.terms)), np.float32)
        for row, text in enumerate(texts):
            for term in place.keys() & terms_of(text):
                x[row, place[term]] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column for each category, in chain order."""
        made = np.zeros((len(x), 0))
        for weights in self.weights:
            made = np.column_stack([made, predict(np.column_stack([x, made]), weights)])
        return made


def calibrated(scores: np.ndarray, toxic: np.ndarray, false_alarms: float = FALSE_ALARMS) -> float:
    """Lowest threshold that rejects at most ``false_alarms`` of the clean rows, halfway to the next toxic row's score."""
    clean = np.sort(scores[toxic == 0])[::-1]
    limit = clean[int(false_alarms * len(clean))] if len(clean) else 0.0
    above = scores[(toxic == 1) & (scores > limit)]
    highest = above.min() if len(above) else 1.0
    return float((limit + highest) / 2)


def fit_chain(terms: list[str], categories: tuple[str, ...], x: np.ndarray, y: np.ndarray) -> Chain:
    """Fit one model for each column of ``y``, feeding each the earlier ones' out-of-fold predictions.

    The last model's own out-of-fold predictions set the chain's threshold.
    """
    earlier, weights, fold = np.zeros((len(x), 0)), [], folds(len(x), FOLDS)
    for k in range(len(categories)):
        read = np.column_stack([x, earlier])
        weights.append(fit_logistic(read, y[:, k]))
        held_out = np.zeros(len(x))
        for f in range(FOLDS):
            held_out[fold == f] = predict(read[fold == f], fit_logistic(read[fold != f], y[fold != f, k]))
        earlier = np.column_stack([earlier, held_out])
    return Chain(terms, categories, weights, calibrated(earlier[:, -1], y[:, -1]))


def telling_terms(training: DataFrame, count: int = TERMS) -> list[str]:
    """Terms of ``training(text, toxic)`` that are most tied to toxic texts."""

    def run(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, flag in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if flag else clean).update(terms_of(text))
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(terms, pa.string()), "toxic": [toxic[t] for t in terms] or pa.array([], pa.int64()),
             "clean": [clean[t] for t in terms] or pa.array([], pa.int64())}
        )

    sizes = training.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, (sizes[1] or 0) - (sizes[0] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    counted = training.select("text", "toxic").mapInArrow(run, "term string, toxic bigint, clean bigint")
    ranked = (
        counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3").withColumn("odds", odds).where("odds > 1")
        .orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "term").limit(count)
    )
    return [row["term"] for row in ranked.select("term").collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit the chain on labelled documents; ``labels`` holds ``id_col`` and ``toxic`` (0 or 1).

    Labels say only whether a text is toxic. Two finer categories are read
    off the toxic texts themselves: ``repeated`` has four or more of the
    telling terms, and in ``dense`` ones they make up a fiftieth of the
    distinct terms. At most ``TRAINING_ROWS`` labelled documents are used.
    Without toxic examples the chain finds nothing.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("label_id")).agg(F.max(F.col("toxic").cast("bigint")).alias("toxic"))
        .orderBy(F.xxhash64("label_id"), "label_id").limit(TRAINING_ROWS)
    )
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    training = own.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("text", "toxic")
    terms = telling_terms(training)
    reader = Chain(terms, (), [])

    def start():
        def each(texts):
            return {
                "found": pa.array([np.flatnonzero(row) for row in reader.presence(texts)], pa.list_(pa.int64())),
                "distinct": pa.array([len(terms_of(t)) for t in texts], pa.int64()),
            }

        return each

    rows = map_texts(training, "text", "found array<bigint>, distinct bigint", start).collect() if terms else []
    if not rows:
        return Chain([], CATEGORIES, [np.array([*[0.0] * k, -40.0]) for k in range(len(CATEGORIES))])
    rows.sort(key=lambda r: (r["toxic"], r["distinct"], r["found"]))  # folds don't depend on the order of arrival
    x = np.zeros((len(rows), len(terms)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1
    toxic = np.array([r["toxic"] for r in rows], float)
    hits, distinct = x.sum(axis=1), np.array([r["distinct"] for r in rows])
    return fit_chain(terms, CATEGORIES, x, np.column_stack([toxic * (50 * hits >= distinct), toxic * (hits >= 4), toxic]))


def score_toxicity(docs: DataFrame, chain: Chain, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``p_<category>`` for each category of the chain; all columns but the text pass through, it with ``keep_text``.

    Null and empty texts score like any text without telling terms. Rows are
    scored one by one, so repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def start():
        return lambda texts: dict(zip(names, shared.value.probabilities(shared.value.presence(texts)).T.copy()))

    return map_texts(docs, text_col, ", ".join(f"{n} double" for n in names), start, keep_text=keep_text)


def find_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its category probabilities and ``toxic``: whether the last reaches ``threshold``, by default the chain's own."""
    chain = train_toxicity(docs, labels, id_col, text_col)
    scored = score_toxicity(docs.select(id_col, text_col), chain, text_col)
    return scored.withColumn("toxic", F.col(f"p_{chain.categories[-1]}") >= (chain.threshold if threshold is None else threshold))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float | None = None, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without toxic documents; all columns stay."""
    chain = train_toxicity(docs, labels, text_col=text_col, **options)
    numbered = docs.toDF(*[f"in{i}" for i in range(len(docs.columns))])  # no name can then clash with a score's
    scored = score_toxicity(numbered, chain, f"in{docs.columns.index(text_col)}", keep_text=True)
    limit = chain.threshold if threshold is None else threshold
    return scored.where(F.col(f"p_{chain.categories[-1]}") < limit).select(*numbered.columns).toDF(*docs.columns)
