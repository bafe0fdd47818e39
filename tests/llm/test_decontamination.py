import itertools
import random
import re

from indicatorlake.llm.decontamination import MASKS, find_overlaps, remove_contaminated

from .conftest import prose


def words_of(text):
    return re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\W\u3040-\u30ff\u4e00-\u9fff]+", (text or "").lower())


def plain_overlaps(docs, items):
    """Most words of each item found in place, over every alignment that counts."""
    found = {}
    for i, text in docs:
        words = words_of(text)
        for k, item in items:
            own = words_of(item)
            best = 0
            for s in range(-len(own), len(words)):
                same = [0 <= s + j < len(words) and words[s + j] == w for j, w in enumerate(own)]
                if sum(same) >= 0.8 * len(own) or any(sum(same[j : j + 15]) >= 12 for j in range(len(own) - 14)):
                    best = max(best, sum(same))
            if best and (len(own) >= 3 or own == words):
                found[i, k] = (best, len(own))
    return found


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(3)
    items = [(k, prose(rng, rng.randrange(15, 40))) for k in range(12)] + [(50, None), (51, ""), (52, "too short here"), (3, None)]
    docs = [(i, prose(rng, 80)) for i in range(30)] + [(90, None), (91, ""), (92, "few words")]
    for i, (k, item) in enumerate(items[:12]):  # passages with up to a fifth of their words replaced, or a few more
        words = item.split()
        for at in rng.sample(range(len(words)), int(len(words) * (0.2 if i % 3 else 0.35))):
            words[at] = "replaced"
        docs.append((100 + i, f"{prose(rng, 9)}. {' '.join(words).upper()}! {prose(rng, 9 * (i % 2))}"))
    docs += [docs[-2], (None, items[0][1])]
    d = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, words string, item int")
    b = spark.createDataFrame([(k, t, "x") for k, t in items], "item_id bigint, text string, seed string")
    want = plain_overlaps(docs, items)
    for words_per_pass in (500_000, 100):  # one pass, then several
        rows = find_overlaps(d, b, words_per_pass=words_per_pass).collect()
        assert {(r["doc_id"], r["item_id"]): (r["matched_words"], r["item_words"]) for r in rows} == want
        assert len(rows) == len(want)
    left = remove_contaminated(d, b)
    assert left.columns == d.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted(
        i for i, _ in docs if i is not None and i not in {i for i, _ in want})
    assert find_overlaps(d.limit(0), b).count() == find_overlaps(d, b.limit(0)).count() == 0


def test_short_items_with_replaced_words_equal_brute_force(spark):
    rng = random.Random(14)
    items, docs = [], []
    for n in range(5, 15):
        items.append((n, " ".join(f"{w}{n}" for w in prose(rng, n).split())))
        for bad in itertools.combinations(range(n), n // 5):
            words = items[-1][1].split()
            for at in bad:
                words[at] = "replaced"
            docs.append((len(docs), f"before {' '.join(words)} after"))
    d = spark.createDataFrame(docs, "doc_id int, text string")
    b = spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["item_words"]) for r in find_overlaps(d, b).collect()}
    assert found == plain_overlaps(docs, items) and len(found) == len(docs)


def test_items_of_few_words_and_without_spaces(spark):
    items = [(1, "What is the capital?"), (2, "法国的首都是哪座城市"), (3, "Yes"), (4, "forty two"), (5, "in the end"), (6, "東京タワーの高さは何メートルですか、教えてください")]
    docs = [(1, "He asked: what is the capital, and left."), (2, "问题:法国的首都是哪座城市?巴黎。"), (3, "yes!"), (4, "Yes, forty two of them"), (5, "Forty-two"),
            (6, "what was the capital"), (7, "法国的首都在哪里"), (8, "In the end."), (9, "えっと、東京タワーの高さは約何メートルですか教えてください")]
    d, b = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["item_words"]) for r in find_overlaps(d, b).collect()}
    assert found == plain_overlaps(docs, items)
    assert {(1, 1), (2, 2), (3, 3), (5, 4), (8, 5)} <= set(found) and not {4, 6, 7} & {i for i, _ in found}


def test_repeated_words(spark):
    items = [(1, "la " * 40), (2, "la " * 20 + "li " * 20)]
    docs = [(1, "la " * 500), (2, "la " * 31), (3, "la " * 200 + "li " * 9 + "lo " * 9)]
    d, b = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["item_words"]) for r in find_overlaps(d, b).collect()}
    assert found == plain_overlaps(docs, items)


def test_excerpts_of_long_items_are_found(spark):
    rng = random.Random(12)
    words = [f"{w}{i}" for i, w in enumerate(prose(rng, 59).split())]
    cut = {1: words[:45], 2: words[20:], 3: words[30:45], 4: [*words[5:12], "replaced", *words[13:20]], 5: words[30:41]}
    docs = [(i, f"{prose(rng, 40)} {' '.join(part)} {prose(rng, 40)}") for i, part in cut.items()]
    d = spark.createDataFrame(docs, "doc_id int, text string")
    b = spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")
    found = {r["doc_id"]: r["matched_words"] for r in find_overlaps(d, b).collect()}
    assert found == {1: 45, 2: 39, 3: 15, 4: 14}
    assert [r["doc_id"] for r in remove_contaminated(d, b).collect()] == [5]


def test_masks_find_any_three_replaced_words_of_fifteen():
    for bad in itertools.combinations(range(15), 3):
        assert any(
            all(bit == "0" or at + k not in bad for k, bit in enumerate(mask))
            for mask in MASKS for at in range(15 - len(mask) + 1)
        )
