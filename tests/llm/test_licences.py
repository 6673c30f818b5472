"""Licence places against a plain search for consecutive words."""

from __future__ import annotations

import re

from tripcarbon.llm import licences

TEXTS = [
    None,
    "",
    "GNU General Public License",
    "gnu gnu general public license, Apache-License; MIT license. cc by cc by",
    "Der Mann mit der license und mit License mit",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "general public license gnu",
    "éapache license apache license apache license",
    "apache license " * 4000,
    "w " * 30000 + "mit license",
]


def places(text: str | None) -> tuple:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label)
        for phrase, label in licences.FAMILIES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_places_match_plain_search(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    for row in licences.scan(df).collect():
        got = sorted((n.start, n.label) for n in row.notices if n.family)
        assert (row.n_words, got) == places(TEXTS[row.doc_id]), row.doc_id


def test_exact_licences_are_named(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    labels = {r.doc_id: {n.label for n in r.notices} for r in licences.scan(df).collect()}
    assert labels[5] == {"gpl", "gpl-3"} and labels[6] == {"cc-by", "cc-by-nc-4.0"} and labels[7] == set()


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, notices string, n_words string"
    assert licences.scan(spark.createDataFrame([], schema)).count() == 0
    assert licences.scan(spark.createDataFrame([(1, "mit license", "a", "b")], schema).union(
        spark.createDataFrame([(1, "mit license", "a", "b")], schema))).where("n_words = 2").count() == 2


def test_every_document_has_a_row(spark, odd_dir):
    assert licences.licence_labels(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
