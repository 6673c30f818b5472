"""Licence notices in texts, found through a positional index of rare words.

Each template is a notice with a key phrase that must stand in the text word
for word. The words of all templates are ranked by how many documents hold
them; each template is posted under its rarest key word, with the other words'
positions relative to it. A document looks up its words in that index, and for
every posting checks the key phrase and counts the notice's rare words at their
relative places. The index is a small literal built from the templates, so the
scan needs no join and no shuffle, whatever a document or source repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.text import NOT_IN_WORDS, let, split_words

#: Phrases that name a licence family: key phrase, label.
FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices of single licences: key phrase, wider notice around it, label.
NOTICES = [
    ("gnu general public license version 2", "licensed under the gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "licensed under the gnu general public license version 3", "gpl-3"),
    ("gnu lesser general public license", "under the terms of the gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "under the terms of the gnu affero general public license", "agpl"),
    ("apache license version 2 0", "licensed under the apache license version 2 0", "apache-2.0"),
    ("cc by 4 0", "licensed under cc by 4 0", "cc-by-4.0"),
    ("cc by sa 4 0", "licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("cc by nc 4 0", "licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("mozilla public license", "subject to the terms of the mozilla public license", "mpl"),
    ("permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-text"),
    ("redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted", "bsd-text"),
]
#: Rare words of a notice that are looked for around its key phrase.
RARE_WORDS = 6

_Template = tuple[list[str], list[str], str, bool]


def _templates() -> list[_Template]:
    """Key phrase, notice, label, and whether the label names a family."""
    named = [(k.split(), k.split(), label, True) for k, label in FAMILIES.items()]
    return named + [(key.split(), notice.split(), label, False) for key, notice, label in NOTICES]


def document_frequency(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many rows hold each word of ``vocabulary``; at most one result row per vocabulary word."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = words.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    return {w: n for w, n in found.collect()}


def build_index(frequency: dict[str, int], n_docs: int) -> tuple[list[str], Column]:
    """The index's words and a map from each to its postings."""
    idf = lambda w: math.log((1 + n_docs) / (1 + frequency.get(w, 0)))
    postings: dict[str, list[Column]] = {}
    for key, notice, label, family in _templates():
        start = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
        anchor = max(range(len(key)), key=lambda i: idf(key[i]))
        rare = sorted(range(len(notice)), key=lambda i: -idf(notice[i]))[:RARE_WORDS]
        at = lambda places: F.array(*[F.struct(F.lit(i).alias("at"), F.lit(w).alias("word")) for i, w in places])
        postings.setdefault(key[anchor], []).append(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(family).alias("family"),
                F.lit(-anchor).alias("start"),
                at([(i - anchor, w) for i, w in enumerate(key)]).alias("key"),
                at([(i - start - anchor, notice[i]) for i in rare]).alias("rare"),
            )
        )
    return list(postings), F.create_map(*[x for w, p in postings.items() for x in (F.lit(w), F.array(*p))])


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``n_words`` and ``notices``: every place of every template.

    A notice has a ``label``, whether it names a ``family``, its key phrase's
    first word (``start``, from 0) and ``support``, the share of its rare words
    found in place. NULL and empty texts have no words and an empty array.
    Columns of ``docs`` with these names are replaced.
    """
    words = split_words(F.lower("text"), NOT_IN_WORDS)
    vocabulary = sorted({w for key, notice, *_ in _templates() for w in key + notice})
    frequency = document_frequency(docs.select(words.alias("words")), vocabulary)
    anchors, index = build_index(frequency, docs.count())

    def look_up(ws: Column) -> Column:
        places = F.array_compact(F.transform(ws, lambda w, i: F.when(w.isin(anchors), i)))
        there = lambda i: lambda x: F.coalesce((i + x["at"] >= 0) & (F.get(ws, i + x["at"]) == x["word"]), F.lit(False))

        def at(i: Column) -> Column:
            verified = F.filter(F.element_at(index, F.get(ws, i)), lambda p: F.forall(p["key"], there(i)))
            return F.transform(
                verified,
                lambda p: F.struct(
                    p["label"].alias("label"),
                    p["family"].alias("family"),
                    (i + p["start"]).cast("long").alias("start"),
                    (F.size(F.filter(p["rare"], there(i))) / F.size(p["rare"])).alias("support"),
                ),
            )

        return F.struct(F.size(ws).cast("long").alias("n_words"), F.flatten(F.transform(places, at)).alias("notices"))

    found = docs.withColumn("notices", let(words, look_up))
    return found.withColumns({"n_words": F.col("notices")["n_words"], "notices": F.col("notices")["notices"]})


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families, exact licences and their places in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    starts = F.transform("base", lambda x: x["start"])
    return (
        scan(docs)
        .select("doc_id", "n_words", "notices", F.filter("notices", lambda x: x["family"]).alias("base"))
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            labels(F.col("base")).alias("base_labels"),
            labels(F.col("notices")).alias("labels"),
            F.coalesce(F.array_max(F.transform("notices", lambda x: x["support"])), F.lit(0.0)).alias("score"),
        )
    )
