"""Quality rules for documents: repetition counts and language-specific perplexity bands."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.kneser_ney import CharModel, count_grams
from indicatorlake.llm.tables import keep

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: Half the width of a language's band, in median absolute deviations of its documents. Chosen on labelled documents:
#: the narrowest whole number at which the band loses at most one in a hundred good ones.
BAND_WIDTH = 4.0
#: Texts of this many characters get a band wider by half; short texts vary more than long ones.
SHORT_CHARS = 1_000
#: Characters that one task turns into n-grams at once; bounds its memory whatever the texts' lengths.
CHARS_AT_ONCE = 2_000_000


def repeated_words(words: list) -> int:
    """Words covered by five-word windows that occur twice or more, first occurrences included."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))

    def joined(a, b):  # one number for each distinct pair
        return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]

    twos = joined(ids[:-1], ids[1:])
    fours = joined(twos[:-2], twos[2:])
    if fours.max() + 1 == len(fours):
        return 0
    fives = joined(fours[:-1], ids[4:])
    again = (np.bincount(fives) > 1)[fives].astype(np.int64)
    cover = np.zeros(len(words) + 1, np.int64)
    cover[:n] += again
    cover[WINDOW_WORDS:] -= again
    return int((cover.cumsum() > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(map(raw.count, (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c")))
    symbols = sum(raw.count(SYMBOLS[i : i + 1]) for i in range(len(SYMBOLS)))
    return len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def by_language(languages: list, texts: list) -> Iterator[tuple[str, list[int]]]:
    """Rows of each language that have text, in groups of about ``CHARS_AT_ONCE`` characters."""
    rows, sizes = defaultdict(list), defaultdict(int)
    for i, (language, text) in enumerate(zip(languages, texts)):
        if text:
            rows[language].append(i)
            sizes[language] += len(text)
            if sizes[language] >= CHARS_AT_ONCE:
                yield language, rows.pop(language)
                del sizes[language]
    yield from rows.items()


def count_character_grams(texts: DataFrame) -> DataFrame:
    """``(lang, gram, count)`` of the packed character 4-grams of ``texts(lang, text)``."""

    def run(batches):
        for batch in batches:
            languages, own = (batch.column(i).to_pylist() for i in range(2))
            for language, rows in by_language(languages, own):
                grams, counts = count_grams([own[i] for i in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "count"],
                )

    found = texts.mapInArrow(run, "lang string, gram bigint, count bigint")
    return found.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", band_width: float = BAND_WIDTH
) -> DataFrame:
    """One row per document: base counts, perplexity, its language's band, and ``kept``.

    A document fails the base rules with under 10 words, or with over a fifth
    of its words in repeated five-word windows. Otherwise it is kept if its
    perplexity lies in the band of its language.

    A modified Kneser-Ney model of character 4-grams is counted by Spark over
    all documents of each language. A band is centred on the language's
    median and set in median absolute deviations, so it adapts to the corpus;
    too low means templated or repeated text, too high means noise.

    Null and empty texts have no words and fail. Languages other than two- or
    three-letter codes share one model. Repeated rows each get a row. Other
    columns are ignored; an empty table gives an empty result.
    """
    language = F.when(F.col(lang_col).rlike("^[a-z]{2,3}$"), F.col(lang_col)).otherwise("other")
    own = docs.select(F.col(id_col).alias("id"), language.alias("lang"), F.col(text_col).alias("text"))
    # distinct 4-grams only: some hundred thousand for a language, growing far more slowly than the text
    counted = count_character_grams(own.select("lang", "text")).toArrow()
    tables = {}
    for name in counted.column("lang").unique().to_pylist():
        part = counted.filter(pa.compute.equal(counted.column("lang"), name))
        tables[name] = (part.column("gram").to_numpy().view(np.uint64), part.column("count").to_numpy())
    models = docs.sparkSession.sparkContext.broadcast({name: CharModel(*t) for name, t in tables.items()})
    scored = keep(_scores(own, models), "text-scores")

    usual = scored.where(F.col("n_words") >= MIN_WORDS).select("lang", "bits")
    middle = usual.groupBy("lang").agg(F.percentile_approx("bits", 0.5, 10_000).alias("middle"))
    spread = (
        usual.join(F.broadcast(middle), "lang")
        .groupBy("lang", "middle")
        .agg(F.percentile_approx(F.abs(F.col("bits") - F.col("middle")), 0.5, 10_000).alias("spread"))
        .withColumnRenamed("lang", "band_lang")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    reach = band_width * F.col("spread") * F.sqrt(1 + SHORT_CHARS / F.greatest(F.col("n_chars"), F.lit(1)))
    inside = F.abs(F.col("bits") - F.col("middle")) <= F.greatest(reach, F.lit(0.01))
    return (
        scored.join(F.broadcast(spread), F.col("lang") == F.col("band_lang"), "left")  # a row for each language
        .select(
            F.col("id").alias(id_col),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & F.coalesce(inside, F.lit(True))).alias("kept"),
            F.pow(F.lit(2.0), "bits").alias("perplexity"),
            F.pow(F.lit(2.0), F.col("middle") - reach).alias("lowest_perplexity"),
            F.pow(F.lit(2.0), F.col("middle") + reach).alias("highest_perplexity"),
        )
    )


def _scores(own: DataFrame, models) -> DataFrame:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            ids, (languages, texts) = batch.column(0), (batch.column(i).to_pylist() for i in (1, 2))
            bits = np.zeros(len(texts))
            for language, rows in by_language(languages, texts):
                bits[rows] = models.value[language].bits_per_character([texts[i] for i in rows])
            counts = np.array([base_counts(t) for t in texts], np.int64).reshape(-1, len(names))
            lengths = np.fromiter((len(t or "") for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column(1), *map(pa.array, counts.T.copy()), pa.array(lengths), pa.array(bits)],
                names=["id", "lang", *names, "n_chars", "bits"],
            )

    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(run, f"id {kind}, lang string, " + ", ".join(f"{n} bigint" for n in names) + ", n_chars bigint, bits double")
