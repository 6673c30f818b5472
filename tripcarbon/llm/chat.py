"""Chat transcripts as training text, with a loss mask and a guaranteed way back.

Grammar of a formatted conversation::

    conversation = turn*
    turn         = "<|im_start|>" role LF text "<|im_end|>" LF

Roles are percent-encoded. A text is first written as it is and parsed again;
if the parser doesn't recover exactly the source (the text holds a marker, or
something that looks escaped), it is written with every ``<|`` escaped to
``<\\|``, and one more backslash for each level of escaping already there. The
parser always takes one level away, so escaped texts come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripcarbon.llm.text import let

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(piece.substr(F.length(role) + 2, F.length(piece)), END, 1)
        return F.struct(F.try_url_decode(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _opening(role: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def _body(role: Column, text: Column) -> Column:
    """The text as it stands between its markers: escaped only if it wouldn't survive otherwise."""
    back = parse(F.concat(_opening(role), text, F.lit(END + "\n")))
    return F.when(back == F.array(F.struct(role.alias("role"), text.alias("text"))), text).otherwise(escape(text))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``intact``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in
    the order of ``turn``, NULLs first; equal turn numbers are ordered by role and text, and
    repeated rows are all kept. NULL roles and texts count as empty. A NULL
    ``conv_id`` is a conversation of its own.
    ``loss_spans`` lists start (from 0) and length, in characters of
    ``formatted``, of each assistant text. ``intact`` tells whether parsing
    gave back the source turns; it is true for every input.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    written = (
        turns.select("conv_id", "turn", role, text)
        .withColumns({"opening": _opening(F.col("role")), "body": _body(F.col("role"), F.col("text"))})
        .withColumn("length", F.length("opening") + F.length("body") + len(END) + 1)
        .withColumns(
            {
                "at": F.row_number().over(order),
                "start": F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            }
        )
    )
    rows = F.sort_array(F.collect_list(F.struct("at", "start", "role", "text", "opening", "body")))
    joined = lambda t: F.array_join(F.transform(t, lambda x: F.concat(x["opening"], x["body"], F.lit(END + "\n"))), "")
    span = lambda x: F.struct((x["start"] + F.length(x["opening"])).alias("start"), F.length(x["body"]).alias("length"))
    whole = written.groupBy("conv_id").agg(rows.alias("turns")).withColumn("formatted", joined(F.col("turns")))
    source = F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    return whole.select(
        "conv_id",
        "formatted",
        F.transform(F.filter("turns", lambda x: x["role"] == TRAINED_ROLE), span).alias("loss_spans"),
        (parse(F.col("formatted")) == source).alias("intact"),
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of the trained texts, read back from the formatted conversations."""
    said = lambda t: F.array_join(F.transform(t, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    spans = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(s["start"] + 1, s["length"])))
    digests = let(
        F.struct(parse(F.col("formatted")).alias("turns"), F.array_join(spans, "").alias("loss")),
        lambda x: F.struct(
            F.size(x["turns"]).cast("long").alias("n_turns"),
            F.sha2(said(x["turns"]), 256).alias("turns_sha256"),
            F.length(x["loss"]).cast("long").alias("loss_chars"),
            F.sha2(x["loss"], 256).alias("loss_sha256"),
        ),
    )
    return format_conversations(turns).select(
        "conv_id", digests.alias("digests"), F.length("formatted").cast("long").alias("formatted_chars"), "intact"
    ).select("conv_id", "digests.*", "formatted_chars", "intact")
