"""Quality rules with thresholds that adapt to the language and source of a text.

Fixed rules drop texts of a few words and texts that mostly repeat themselves. Beyond them, each
text is measured against others like it: a KLL quantile sketch per language and source holds the
usual range of every measure, and a text far outside is dropped. Sketches of sources merge into
those of languages and of the whole corpus, which stand in for groups with few texts.

Everything here is built-in functions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.llm.frames import materialize

WORD = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 5
LEAST_WORDS, MOST_REPEATED = 10, 20     # words; hundredths of a text's words
# By default, a group with fewer texts uses the next wider one.
LEAST_TEXTS = 200
# How many interquartile ranges beyond the quartiles a text may lie, and the least range counted
# for each measure, so that a measure which hardly varies rejects nobody for a trifle.
REACH = 4.0
# With them, a source without repetition loses texts with over 40 % duplicate lines or 18 % repeated words.
MEASURES = {"word_length": 1.0, "symbols_per_word": 0.05, "duplicate_lines": 0.1, "repeated_words": 0.045}


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words`` (long).

    A null text has none of anything. Only lines with a word count. A repeated word stands in a five-word window that occurs more
    than once in its text, the first time included.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.expr(r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w <> '')")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    base = docs.withColumns({"words": words, "lines": lines, "n_symbols": _count(text, r"[^#*$%&|<>]+")})
    last = F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0))
    windows = F.expr("transform(sequence(0, greatest(size(words) - %d, 0)), i -> xxhash64(%s))" % (
        WINDOW_WORDS, ", ".join(f"words[i + {k}]" for k in range(WINDOW_WORDS))))
    base = base.withColumn("windows", F.when(last > 0, windows).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window are looked at closely.
    sorted_ = F.expr("array_sort(transform(windows, (h, i) -> struct(h AS h, i AS i)))")
    base = base.withColumn("repeats", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), sorted_))
    starts = F.expr("array_sort(transform(filter(transform(repeats, (x, k) -> struct(x.i AS i, "
                    "(k > 0 AND repeats[greatest(k - 1, 0)].h = x.h) OR (k < size(repeats) - 1 AND "
                    "repeats[least(k + 1, size(repeats) - 1)].h = x.h) AS twice)), x -> x.twice), x -> x.i))")
    base = base.withColumn("starts", starts)
    covered = F.expr("aggregate(transform(starts, (s, k) -> IF(k = size(starts) - 1, %d, least(%d, "
                     "starts[least(k + 1, size(starts) - 1)] - s))), 0L, (a, x) -> a + x)" % (WINDOW_WORDS, WINDOW_WORDS))
    return base.withColumns({
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("words", "lines", "windows", "repeats", "starts")


def _count(text: Column, others: str) -> Column:
    """The number of characters left when ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def apply_quality_rules(docs: DataFrame, keep: list[str] | None = None, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row of ``docs``.

    Needs ``text``, ``lang`` and ``source``; null languages and sources form groups of their own.
    ``kept`` is false for texts that fail a fixed rule or lie outside the range of their group. A
    language and source with fewer than ``least_texts`` texts is judged by the range of its language,
    and a language with fewer by that of all texts, since quartiles of a few texts say little.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in made]
    # Returned columns travel as one, so that their names can't clash with those made here.
    source = docs.select(F.struct(*kept).alias("row"), "text", "lang", "source")
    words = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = materialize(
        measure_texts(source).drop("text").withColumn("base_failed", failed), "measured").withColumns({
            "word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "repeated_words": F.col("n_repeat_words") / words})

    sketches = materialize(
        measured.where("NOT base_failed").groupBy("lang", "source")
        .agg(F.count("*").alias("texts"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "sketches")
    ranges = sketches.select("lang", "source", "texts", *MEASURES)
    by_lang = sketches.groupBy("lang").agg(F.sum("texts").alias("lang_texts"), *(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))
    overall = sketches.agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    ranges = (ranges.join(by_lang, ranges.lang.eqNullSafe(by_lang.lang)).drop(by_lang.lang).join(F.broadcast(overall)))   # one row
    limits = []
    for m, least in MEASURES.items():
        sketch = F.when(F.col("texts") >= least_texts, F.col(m)).when(F.col("lang_texts") >= least_texts, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"low_{m}"), (high + reach).alias(f"high_{m}")]
    ranges = materialize(ranges.select(F.col("lang").alias("lang_"), F.col("source").alias("source_"), *limits), "ranges")

    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.coalesce(F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")), F.lit(True))
    joined = measured.join(ranges, measured.lang.eqNullSafe(ranges.lang_) & measured.source.eqNullSafe(ranges.source_), "left")
    return joined.select("row.*", *made[:-1], (~F.col("base_failed") & inside).alias("kept"))
