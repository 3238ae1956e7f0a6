"""Format conversations for supervised training, one example a reply.

Every assistant turn becomes an example: all turns before it are context, and
only the reply itself is trainable. Everything is done by DataFrame functions.

A turn reads ``<turn role="user">text</turn>``. Inside roles and texts, ``&``,
``<`` and ``"`` are written as ``&amp;``, ``&lt;`` and ``&quot;``, so no text
can look like the end of a turn, and reading gives it back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The ampersand comes first when writing and last when reading.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def reply_examples(turns: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """One example for every reply, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (turns in the example), ``text`` and the
    loss mask: characters ``loss_start`` to ``loss_end`` of ``text``. If a
    conversation doesn't end with a reply, a last example holds all of it
    with an empty mask. Rows go by turn, null first, then by role and text;
    repeated rows are turns of their own. Null roles and texts are empty.
    Rows without a conversation id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    opening = F.concat(F.lit('<turn role="'), escape(role), F.lit('">'))
    whole = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-1)).alias("turn"), role.alias("role"), text.alias("text"),
        opening.alias("opening")))).alias("turns"))
        .withColumn("written", F.transform("turns", lambda t: F.concat(
            t["opening"], escape(t["text"]), F.lit("</turn>"))))
        .withColumn("roles", F.col("turns.role")).withColumn("openings", F.col("turns.opening")))
    n = F.size("roles")
    replies = F.filter(F.sequence(F.lit(1), n), lambda i: (F.element_at("roles", i) == trained_role) | (i == n))
    last = F.col("n_turns")
    trained = F.element_at("roles", last) == trained_role
    context = F.array_join(F.slice("written", F.lit(1), last - 1), "")
    return (whole.select("conv_id", "roles", "openings", "written", F.explode(replies).alias("n_turns"))
            .select("conv_id", "n_turns", context.alias("context"), trained.alias("trained"),
                    F.element_at("written", last).alias("reply"), F.element_at("openings", last).alias("opening"))
            .select("conv_id", "n_turns", F.concat("context", "reply").alias("text"),
                    F.when(F.col("trained"), F.length("context") + F.length("opening")).otherwise(0).alias("loss_start"),
                    F.when(F.col("trained"), F.length("context") + F.length("reply") - len("</turn>"))
                    .otherwise(0).alias("loss_end")))


def read_turns(text: Column) -> Column:
    """Turns of a formatted text as structs of role and text."""
    pieces = F.filter(F.split(text, "</turn>", -1), lambda p: p != "")
    head = '<turn role="'
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(head) + 1)), '">', 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, '">') + 2)).alias("text")))


def masked_text(text: Column, start: Column, end: Column) -> Column:
    """The trainable reply of an example, as it was before formatting."""
    return unescape(F.substr(text, start + 1, end - start))
