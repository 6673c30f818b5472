"""Quality rules whose limits follow the data: outliers of a document's own language and source.

Each document gets a few ratios (symbols per word, repeated lines, words that
echo the word before, word length). Per language and source, every ratio is
summarised by a quantile sketch: row counts over values rounded to a few percent,
so a sketch has a thousand cells at most. Sketches merge by adding counts, so they are built
map-side, a source with a third of all rows costs no more than a small one, and
the sketches of all sources merge into one for their language. A ratio's limit
lies far beyond the upper quartile. A source's own limit and that of its language are
averaged: the more documents a source has, the more its own counts. A document
is rejected when a ratio exceeds the limit, or when it breaks one of the two base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripcarbon.llm.text import let, split_words, store, without

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"

#: Ratio, smallest distance from the upper quartile that counts as an outlier. The floors keep a
#: group whose documents are all alike from rejecting the first one that differs a little.
RATIOS = {"symbol_ratio": 0.25, "dup_line_ratio": 0.5, "echo_ratio": 0.2, "word_length": 6.0}
#: Cells of a sketch per e-fold of a ratio, and the ratio below which cells have equal width.
STEPS, FINE = 50, 0.1
#: A language's limit counts as much as that of a source with so many documents.
PRIOR = 100
#: Times the spread between median and upper quartile that a ratio may exceed the quartile.
FENCE = 8.0


def _repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur at least twice in the text."""

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, g: total + g)

    def places(ordered: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        marked = F.transform(ordered, lambda x, k: F.when(same(k - 1, x) | same(k + 1, x), x["at"]))
        return F.array_sort(F.array_compact(marked))

    def windows(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = let(ordered, lambda o: let(places(o), covered))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), repeated).otherwise(0)

    long_enough = F.size(words) > WINDOW
    return F.when(long_enough, let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))).otherwise(0)


def measures(text: Column) -> Column:
    """Word, symbol, repeated-line, repeated-window and echo counts of a whole text; NULL has no words."""
    text = F.coalesce(text, F.lit(""))
    length_without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    echoes = lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1))))
    return let(
        split_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            length_without(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
            (F.length(text) - length_without(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            echoes(w).alias("echoes"),
        ),
    )


def _with_ratios(measured: DataFrame) -> DataFrame:
    m = F.col("measures")
    words = F.greatest(m["n_words"], F.lit(1))
    ratios = F.struct(
        (m["n_symbols"] / words).alias("symbol_ratio"),
        (m["lines"]["dup"] / F.greatest(m["lines"]["all"], F.lit(1))).alias("dup_line_ratio"),
        (m["echoes"] / words).alias("echo_ratio"),
        (m["word_chars"] / words).alias("word_length"),
    )
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return measured.withColumns({"ratios": ratios, "base_failed": failed})


def _cell(ratio: Column) -> Column:
    return F.round(F.log1p(ratio / FINE) * STEPS).cast("long")


def _value(cell: Column) -> Column:
    return F.expm1(cell / STEPS) * FINE


def sketches(scored: DataFrame) -> DataFrame:
    """Quantile sketches: rows per language, source, ratio and rounded value, of documents that pass the base rules."""
    cells = F.array(*[F.struct(F.lit(r).alias("ratio"), _cell(F.col("ratios")[r]).alias("cell")) for r in RATIOS])
    return (
        scored.where(~F.col("base_failed"))
        .select("doc.lang", "doc.source", F.inline(cells))
        .groupBy("lang", "source", "ratio", "cell")
        .agg(F.count("*").alias("n"))
    )


def limits(sketch: DataFrame, *group: str) -> DataFrame:
    """One row per group: its document count and the highest value that each ratio may take.

    Sketches of finer groups merge here: equal cells add up.
    """
    merged = sketch.groupBy(*group, "ratio", "cell").agg(F.sum("n").alias("n"))
    by = Window.partitionBy(*group, "ratio")
    ranked = merged.withColumns({"upto": F.sum("n").over(by.orderBy("cell")), "rows": F.sum("n").over(by)})
    at = lambda q: _value(F.min(F.when(F.col("upto") >= q * F.col("rows"), F.col("cell"))))
    quartiles = ranked.groupBy(*group, "ratio").agg(F.max("rows").alias("rows"), at(0.5).alias("mid"), at(0.75).alias("high"))
    floor = F.create_map(*[F.lit(x) for pair in RATIOS.items() for x in pair])[F.col("ratio")]
    limit = F.col("high") + F.greatest(FENCE * (F.col("high") - F.col("mid")), floor)
    return quartiles.groupBy(*group).agg(
        F.max("rows").alias("group_rows"), *[F.max(F.when(F.col("ratio") == r, limit)).alias(r) for r in RATIOS]
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the row itself in ``doc``, ``measures``, ``ratios``, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; its other columns may
    have any name. NULL languages and sources form groups of their own, and a
    NULL text has no words, so it fails. Repeated rows each get the same verdict.
    """
    return judge_measured(docs.select(F.struct("*").alias("doc"), measures(F.col("text")).alias("measures")))


def judge_measured(rows: DataFrame) -> DataFrame:
    """``judge`` for rows that carry ``doc``, with ``lang`` and ``source`` at least, and their ``measures``."""
    scored = store(_with_ratios(rows), "quality-measures")
    sketch = store(sketches(scored), "quality-sketches")
    own = store(limits(sketch, "lang", "source"), "quality-limits")
    wide = store(limits(sketch, "lang"), "quality-limits")
    pack = lambda df, name, *keys: df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("group_rows", *RATIOS).alias(name))
    own, wide = pack(own, "own", "lang", "source"), pack(wide, "wide", "lang")
    lang, source = F.col("doc.lang"), F.col("doc.source")
    joined = scored.join(own, lang.eqNullSafe(own.own_lang) & source.eqNullSafe(own.own_source), "left")
    joined = joined.join(wide, lang.eqNullSafe(wide.wide_lang), "left")
    kept = ~F.col("base_failed")
    for ratio in RATIOS:
        own_limit, rows = F.col("own")[ratio], F.col("own")["group_rows"]
        kept &= F.col("ratios")[ratio] <= (own_limit * rows + F.col("wide")[ratio] * PRIOR) / (rows + PRIOR)
    return joined.select(*scored.columns, F.coalesce(kept, F.lit(False)).alias("kept"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged.

    Only keys and measures are stored on the way, no text. An empty table gives an empty result.
    """
    key = F.concat_ws(":", F.md5(F.coalesce("text", F.lit(""))), F.xxhash64("lang", "source"))
    rows = docs.select(F.struct("lang", "source", key.alias("key")).alias("doc"), measures(F.col("text")).alias("measures"))
    rejected = store(judge_measured(rows).where("not kept").select("doc.key").distinct(), "quality-rejected")
    return without(docs, key, rejected)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("doc"), measures(F.col("text")).alias("measures"))
    m = F.col("measures")
    return judge_measured(rows).select(
        "doc.doc_id",
        m["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].cast("long").alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        "base_failed",
        "kept",
    )
