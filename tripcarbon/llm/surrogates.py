"""Personal data replaced by surrogates of the same kind, looks and identity.

Entities are found in each text and reduced to an identity (an address in
lower case, a phone number's digits). A keyed hash turns each identity into a
surrogate in the same format: digits stay digits, letters stay letters of their
script, card numbers keep a valid check digit, names keep their title's gender.
The same identity gets the same surrogate in every document, however it is
written. Surrogates of all identities are compared with each other and with the
originals; where two meet, all but one are drawn again, until every identity
has a surrogate of its own. After a few draws surrogates get longer, so that
formats with few values don't run out. Secrets that are masked already stay.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from bisect import bisect
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.text import mark_known, schema_of, store

#: Titles that give a person away, with the gender that the surrogate keeps.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Señor": "m", "Señora": "f",
    "Monsieur": "m", "Madame": "f", "Господин": "m", "Госпожа": "f",
}
#: What surrogate names are built from, per script: consonants, vowels, and endings by gender.
SYLLABLES = {
    "latin": ("bdfgklmnprstv", "aeiou", {"m": ["n", "r", "s"], "f": ["a", "ia", "ina"]}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"m": ["н", "р", "в"], "f": ["а", "ия", "ина"]}),
    "greek": ("βγδζκλμνπρστ", "αεηιοω", {"m": ["ας", "ης", "ος"], "f": ["α", "η", "ια"]}),
}
#: Letters that replace each other; other letters are replaced by small Latin ones.
SCRIPTS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
HEX_LETTERS = "abcdef"
#: What replaces the signs of secrets that have neither letters nor digits.
SIGNS = "!#$%&*+-/=?@^_~"
#: Draws in an identity's own length; after as many more, surrogates get one longer again.
DRAWS = 4

PATTERNS = {
    "email": r"[^\W_][\w.+%-]{0,63}@(?:[^\W_](?:[\w-]{0,62})\.)+[^\W\d_]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d){7,12}(?!\d)",
    "key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|(?<!\w)gh[pousr]_[A-Za-z0-9]{36}(?!\w)",
    "secret": r"(?i:(?<![^\W_])(?:password|passwd|token|secret|api_key)\s?[=:]\s?\"?)(?P<value>[^\s\"]{8,})",
    "person": rf"(?<!\w)(?P<title>{'|'.join(TITLES)})\.? (?P<name>[^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?)",
}
#: One sign over and over, as in "password: ********", and what may close the sentence.
_MASKED = re.compile(r"([\W_])\1+[.,;:!?)\]}>']*")
#: Numbers of sections and versions, such as 1.2.3.4, which look like addresses.
_SECTION = re.compile(r"\d(?:\.\d){3}")
_ENTITY = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))

ENTITY = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("identity", pa.string())])


def find_entities(text: str) -> list[dict]:
    """Places, kinds and identities of personal data, in the order of the text.

    A person's given name and surname are entities of their own. Once a title
    gives a name away, it is found wherever else it stands in the text.
    """
    found = []
    for m in _ENTITY.finditer(text):
        kind = m.lastgroup if m.lastgroup in PATTERNS else next(k for k in PATTERNS if m[k])
        start, end = m.span("value" if kind == "secret" else "name" if kind == "person" else kind)
        if kind == "secret" and _MASKED.fullmatch(text, start, end) or kind == "ip" and _SECTION.fullmatch(text, start, end):
            continue
        if kind == "person":
            names = [(w.start() + start, w.end() + start) for w in re.finditer(r"\S+", text[start:end])]
            kinds = [f"given-{TITLES[m['title']]}", "surname"][-len(names) :]
            found += [(a, b, k, text[a:b].lower()) for (a, b), k in zip(names, kinds)]
        elif kind in ("card", "phone"):
            found.append((start, end, kind, re.sub(r"\D", "", text[start:end])))
        else:
            found.append((start, end, kind, text[start:end] if kind in ("key", "secret") else text[start:end].lower()))
    if names := {text[a:b]: (kind, identity) for a, b, kind, identity in found if kind.startswith(("given", "surname"))}:
        taken = sorted(found)
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, names))})(?!\w)", text):
            before = bisect(taken, (m.end(),)) - 1
            if before < 0 or taken[before][1] <= m.start():
                found.append((*m.span(), *names[m[0]]))
    return [dict(zip(("start", "end", "kind", "identity"), e)) for e in sorted(found)]


def _check_digit(digits: str) -> str:
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def surrogate(kind: str, identity: str, key: bytes, draw: int) -> str:
    """The ``draw``-th surrogate of an identity, in the identity's own form; late draws are longer."""
    seed = hmac.new(key, f"{kind}\0{identity}\0{draw}".encode(), hashlib.sha256).digest()
    noise = (b for i in count() for b in hashlib.sha256(seed + i.to_bytes(4, "big")).digest())
    pick = lambda choices: choices[(next(noise) * 256 + next(noise)) % len(choices)]
    if kind in ("given-m", "given-f", "surname"):
        script = "cyrillic" if "а" <= identity[0] <= "я" else "greek" if "ά" <= identity[0] <= "ώ" else "latin"
        consonants, vowels, endings = SYLLABLES[script]
        body = "".join(pick(consonants) + pick(vowels) for _ in range(2 + draw))
        return body + pick(consonants) + pick(endings[kind[-1]] if kind != "surname" else [pick(vowels) + pick(consonants)])
    longer = draw // DRAWS
    if kind == "ip":
        # Parts of more than three digits come last, when no real address is left.
        sizes = [max(min(3, len(part) + longer), longer) for part in identity.split(".")]
        return ".".join(str(pick(range(100, 256) if n == 3 else range(10 ** (n - 1), 10**n))) for n in sizes)
    keep = 1 if kind in ("card", "phone") else 4 if kind == "key" else 0
    checked = kind == "card" and _check_digit(identity[:-1]) == identity[-1]
    worded = any(c.isalnum() for c in identity)
    identity = identity[:keep] + next((c for c in identity[keep:] if c.isalnum()), "*") * longer + identity[keep:]
    tail = len(identity) - identity[::-1].index(".") - 1 if kind == "email" else len(identity)
    out = list(identity)
    letters = [HEX_LETTERS] if kind == "secret" and re.fullmatch(r"[0-9a-f]+", identity) else SCRIPTS
    for i in range(keep, tail):
        c = identity[i]
        if c.isdigit():
            out[i] = pick("0123456789")
        elif c.isalnum():
            script = next((s for s in letters if c.lower() in s), letters[0])
            out[i] = pick(script).upper() if c.isupper() else pick(script)
        elif not worded:
            out[i] = pick(SIGNS)
    if checked:
        out[-1] = _check_digit("".join(out[:-1]))
    return "".join(out)


def dress(replacement: str, original: str, kind: str) -> str:
    """The surrogate written the way the original was: its separators and its capitals."""
    if kind in ("card", "phone"):
        digits = iter(replacement)
        return "".join(next(digits) if c.isdigit() else c for c in original) + "".join(digits)
    if kind.startswith(("given", "surname")):
        return replacement.upper() if original.isupper() else replacement.capitalize()
    if kind == "email" and len(replacement) == len(original):
        return "".join(r.upper() if o.isupper() else r for r, o in zip(replacement, original))
    return replacement


def assign(identities: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``identity``, none shared and none equal to any original."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("kind", "identity", "draw")))
            yield batch.append_column("surrogate", pa.array([surrogate(k, i, key, d) for k, i, d in rows], pa.string()))

    schema = "kind string, identity string, draw int, surrogate string"
    drawn = store(identities.select("kind", "identity", F.lit(0).alias("draw")).mapInArrow(draw, schema), "surrogates")
    originals = identities.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"), F.count("*").alias("n"))
        taken = owners.join(originals, ["kind", "surrogate"], "left").where("n > 1 or real")
        taken = store(taken.select("kind", "surrogate", "owner", "real"), "collisions")
        if taken.isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        again = F.col("owner").isNotNull() & (F.col("real").isNotNull() | (F.col("identity") != F.col("owner")))
        marked = drawn.join(taken, ["kind", "surrogate"], "left").withColumn("again", again)
        redrawn = marked.where("again").select("kind", "identity", (F.col("draw") + 1).alias("draw")).mapInArrow(draw, schema)
        drawn = store(marked.where("not again").select("kind", "identity", "draw", "surrogate").union(redrawn), "surrogates")


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_entities(t) if t else [] for t in batch.column("text").to_pylist()]
        columns = [batch.column("key"), pa.array(found, pa.list_(ENTITY))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "entities"]).filter(pa.array(map(bool, found), pa.bool_()))


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, changes in zip(batch.column("text").to_pylist(), batch.column("changes").to_pylist()):
            if not changes:
                texts.append(text)
                continue
            parts, at = [], 0
            for c in changes:
                parts += [text[at : c["start"]], dress(c["surrogate"], text[c["start"] : c["end"]], c["kind"])]
                at = c["end"]
            texts.append("".join(parts) + text[at:])
        counts = pc.list_value_length(batch.column("changes"))
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string()), counts], ["rest", "text", "n_replaced"])


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Per row of ``docs``: its other columns in ``rest``, its ``text`` with surrogates, and ``n_replaced``.

    ``docs`` needs ``text``; NULL and empty texts stay as they are, and equal
    texts change alike. The same secret ``key`` gives the same surrogates for
    the same documents; without it they can't be traced back. If none is given,
    a new one is drawn and forgotten. A text is handled as a whole, however
    long. Only texts with personal data are shuffled, and none is stored.
    """
    key = key or secrets.token_bytes(32)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others or [F.lit(0)]).alias("rest"), "text", F.md5("text").alias("key"))
    entity = "entities array<struct<start:int,end:int,kind:string,identity:string>>"
    found = store(rows.select("key", "text").mapInArrow(_detect, f"key string, {entity}"), "entities")
    # Copies of a text have the same entities.
    entities = found.groupBy("key").agg(F.first("entities").alias("entities")).select("key", F.inline("entities"))
    mapping = assign(store(entities.select("kind", "identity").distinct(), "identities"), key)
    change = F.struct("start", "end", "kind", "surrogate")
    changes = entities.join(mapping, ["kind", "identity"]).groupBy("key").agg(F.sort_array(F.collect_list(change)).alias("changes"))
    changes = store(changes, "text-changes")
    marked = mark_known(rows, "key", changes.select("key"))
    touched = marked.where("known").join(changes, "key", "left").select("rest", "text", F.coalesce("changes", F.array()).alias("changes"))
    replaced = touched.mapInArrow(_replace, schema_of(rows, "rest", "text string, n_replaced int"))
    return marked.where("not known").select("rest", "text", F.lit(0).alias("n_replaced")).union(replaced)


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The documents with surrogates for personal data; all other columns unchanged."""
    masked = replace_personal_data(docs, key)
    return masked.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])


def masked_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document's text with surrogates, and how many entities were replaced."""
    masked = replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), key)
    return masked.select("rest.doc_id", "text", "n_replaced")
