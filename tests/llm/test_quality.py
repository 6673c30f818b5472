"""Quality rules against a plain Python count, and their verdicts on planted outliers."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from tripcarbon.llm import quality

#: Texts made up for the test: empty, missing, repetitive, symbol-laden and very long ones.
TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r ",
    "one",
    "a b c d e f g h",
    "a b c d e f g h a b c d e f g h",
    " ".join(["x"] * 9),
    " ".join(["x"] * 500),
    "same line here\nother\nsame line here\n \n \nsame line here",
    "Tab\tand\vfeeds\fcount\ras spaces",
    "sym#*$%&|<>bols ### $$$ and words",
    "naïve 𝒳 emoji 😀 words joined   wide",
    " ".join(f"w{i}" for i in range(20000)),
    " ".join(f"w{i % 700}" for i in range(20000)),
]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_measures_match_plain_count(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    for row in df.withColumn("m", quality.measures(df.text)).collect():
        m = row.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.lines.dup, m.n_repeat_words) == counts(TEXTS[row.doc_id]), row.doc_id


def plain(i: int) -> str:
    return " ".join(f"word{(i * 37 + k) % 5000}" for k in range(60))


def test_outliers_of_a_source_go_and_its_usual_documents_stay(spark):
    # Source "symbols" is full of symbols by nature (made up for the test), source "prose" is not.
    docs = [(i, plain(i), "en", "prose") for i in range(150)]
    docs += [(1000 + i, plain(i).replace("word", "# word"), "en", "symbols") for i in range(150)]
    docs += [(5000, plain(3).replace("word", "## % word"), "en", "prose"), (5001, None, None, None), (5002, plain(9), None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    kept = {r.doc.doc_id: r.kept for r in quality.judge(df).collect()}
    assert not kept[5000] and not kept[5001] and kept[5002]
    assert all(kept[i] for i in range(150)) and all(kept[1000 + i] for i in range(150))


def upper_limit(values: list[float], floor: float) -> float:
    """Median and upper quartile of values rounded as in a sketch, and the fence above them."""
    cells = sorted(round(math.log1p(v / quality.FINE) * quality.STEPS) for v in values)
    mid, high = (math.expm1(cells[math.ceil(q * len(cells)) - 1] / quality.STEPS) * quality.FINE for q in (0.5, 0.75))
    return high + max(quality.FENCE * (high - mid), floor)


def test_verdicts_match_plain_version(spark, odd_dir):
    judged = quality.judge(spark.read.parquet(f"{odd_dir}/documents.parquet")).collect()
    good = [r for r in judged if not r.base_failed]
    for ratio, floor in quality.RATIOS.items():
        of_lang, of_source = defaultdict(list), defaultdict(list)
        for r in good:
            of_lang[r.doc.lang].append(r.ratios[ratio])
            of_source[r.doc.lang, r.doc.source].append(r.ratios[ratio])
        for r in good:
            own = of_source[r.doc.lang, r.doc.source]
            weighed = len(own) * upper_limit(own, floor) + quality.PRIOR * upper_limit(of_lang[r.doc.lang], floor)
            if r.ratios[ratio] > weighed / (len(own) + quality.PRIOR):
                assert not r.kept
                good = [x for x in good if x is not r]
    assert all(r.kept for r in good)
    assert sum(r.kept for r in judged) == len(good)


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, lang string, source string, kept string, measures int, doc string"
    assert quality.judge(spark.createDataFrame([], schema)).count() == 0
    one = spark.createDataFrame([(1, plain(1), "en", "s", "old", 7, "r")] * 2, schema)
    assert [(r.kept, r.doc.kept) for r in quality.judge(one).collect()] == [(True, "old")] * 2
    assert quality.keep_good(spark, one, "").collect() == one.collect()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_verdicts_cover_every_document(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = quality.quality_verdicts(spark, data)
    assert got.count() == spark.read.parquet(f"{data}/documents.parquet").count()
    assert got.where("base_failed and kept").count() == 0
