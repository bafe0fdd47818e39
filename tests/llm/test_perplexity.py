import random
import re
from collections import Counter

import numpy as np

from indicatorlake.llm.kneser_ney import CharModel, count_grams
from indicatorlake.llm.perplexity import base_counts, quality_verdicts

from ..conftest import data_dir
from .conftest import prose


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_rules(texts):
    rng = random.Random(8)
    made = [" ".join(rng.choice("ab") for _ in range(n)) for n in range(40) for _ in range(5)]
    made += ["a\n\na\nb\n a\na\n", "x\x85y\x1cz　w", "|<>| #*$%& é🎈"]
    for text in [t for _, t in texts] + made:
        assert base_counts(text) == plain_counts(text)


def test_model_is_a_probability_distribution():
    model = CharModel(*count_grams([prose(random.Random(1), 3_000), "Ünï çødé 🎈"]))
    characters = np.append(model.levels[0][0], np.uint64(0xFFFE))  # all that were seen, and one that was not
    contexts = np.append(model.levels[3][2], np.uint64(0xFFFE))
    every = (contexts[:, None] << np.uint64(16) | characters).ravel()
    table = model.probabilities(every).reshape(len(contexts), -1).sum(axis=1)
    assert np.allclose(table, 1, atol=1e-9)
    usual, odd = model.bits_per_character([prose(random.Random(2), 200), "zq xj kvw qqz jxk " * 20])
    assert usual < 2 < 4 < odd


def test_model_tells_every_character_apart():
    rng = random.Random(3)
    usual = [" ".join("".join(rng.choice("αβγδε") for _ in range(4)) for _ in range(500))]  # made up
    model = CharModel(*count_grams(usual))
    same, shifted = model.bits_per_character([usual[0], usual[0].translate({ord(a): ord(a) + 24 for a in "αβγδε"})])
    assert same < 3 < 4 < shifted


def test_verdicts(spark, docs, texts, no_docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, 300), "en") for i in range(150)]
    rows += [(900, " ".join("".join(rng.choice("qxzjkvw") for _ in range(6)) for _ in range(300)), "en")]
    rows += [(901, " ".join(f"item{k} = {k};" for k in range(300)), "en"), (902, "short text", "en"), (903, None, "en"), (904, "again " * 60, "en")]
    made = {r["doc_id"]: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(made[i]["kept"] for i in range(150))
    assert not any(made[i]["kept"] for i in range(900, 905))
    assert not made[900]["base_failed"] and made[900]["perplexity"] > made[900]["highest_perplexity"]
    assert made[902]["base_failed"] and made[903]["base_failed"] and made[904]["base_failed"]

    odd = quality_verdicts(docs).collect()
    assert sorted((tuple(r)[:6] for r in odd), key=str) == sorted(((i, *plain_counts(t)) for i, t in texts), key=str)
    assert all(r["kept"] is not None for r in odd)
    assert quality_verdicts(no_docs).count() == 0


def test_band_rejects_bad_documents_at_a_small_loss_of_good_ones(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_verdicts(docs).where("not base_failed").join(labels, "doc_id")
    judged = judged.selectExpr("quality", "int(kept) AS kept").groupBy("quality").avg("kept")
    kept = {quality: share for quality, share in judged.collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.7
