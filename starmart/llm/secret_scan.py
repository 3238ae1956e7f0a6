"""Find credentials in texts, and link the parts that belong together.

Some strings are secrets by their looks: an assignment to a name like
``password``, an access identifier, a long run of hexadecimal digits. Others
mean little alone: a random-looking string, a user name, an address. These are
reported only when a part that completes them lies in the same scope, which
an interval join finds. Everything is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

#: Strong kinds in the order that breaks ties, with the least length of what is
#: matched (for assign, of its value, group 2).
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
STRONG = ("assign", "access", "hex")

#: Weak kinds: 40 characters of base 64, a named user or client, an address.
KEY = r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
USER = r"""(?i:\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Z0-9@_.-]{3,})"""
ENDPOINT = r"""\bhttps?://[^\s"'<>]{4,}"""
WEAK = ("key", "user", "endpoint")

#: Kinds that complete a weak one.
COMPLEMENTS = {"key": ("access", "user"), "user": ("assign", "key"), "endpoint": ("assign", "access")}

SCOPE = 300


def matches(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Matches in order: kind, number, length, characters since the one before, and whether it counts.

    ``keep`` is a function of a match that tells whether it counts.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(between, found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("length"),
        (F.lit(True) if keep is None else keep(hit)).alias("ok")))
    numbered = F.transform(pairs, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), p["gap"].alias("gap"), p["length"].alias("length"),
        p["ok"].alias("ok")))
    none = F.expr("cast(array() as array<struct<kind:int,nth:int,gap:int,length:int,ok:boolean>>)")
    return F.when(F.regexp_like(text, F.lit(pattern)), numbered).otherwise(none)


def _places(found: DataFrame) -> DataFrame:
    """Start and end of every match that counts, by adding up what lies before it."""
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return (found.select("row", F.inline("found"))
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before).cast("int")).where("ok")
            .select("row", (F.col("end") - F.col("length")).alias("start"), "kind", "end"))


def scan_secrets(docs: DataFrame, *, scope: int = SCOPE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Credentials in every text of ``docs``.

    Returns ``doc_id`` and ``spans``: structs of ``start``, ``kind`` (index
    in ``STRONG + WEAK``) and ``end``, in code points, end exclusive, ordered
    by start, then kind. A weak candidate counts when a kind that completes it
    begins or ends within ``scope`` characters of it. A null text is empty.
    Each row of ``docs`` gives a row; repeated ids do no harm, and a table
    without rows gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 8
    scratch = Scratch(docs.sparkSession, "secrets")
    rows = scratch.keep(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.concat(matches(text, ASSIGN, 0, value), matches(text, ACCESS, 1), matches(text, HEX, 2),
                 matches(text, KEY, 3), matches(text, USER, 4), matches(text, ENDPOINT, 5)).alias("found")),
        "rows")
    parts = scratch.keep(_places(rows), "places")
    names = STRONG + WEAK
    needs = F.create_map(*[x for k, c in COMPLEMENTS.items() for x in (
        F.lit(names.index(k)), F.array(*[F.lit(names.index(i)) for i in c]))])
    cell = lambda low, high: F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))
    seek = (parts.where(F.col("kind") >= len(STRONG))
            .select("row", "start", "kind", "end", F.explode(needs[F.col("kind")]).alias("need"))
            .select("*", cell(F.col("start") - scope, F.col("end") + scope).alias("cell")))
    there = parts.select("row", F.col("kind").alias("need"), F.col("start").alias("from"),
                         F.col("end").alias("to"), cell(F.col("start"), F.col("end")).alias("cell"))
    linked = (seek.join(there, ["row", "need", "cell"])
              .where((F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope))
              .select(*parts.columns).distinct())
    spans = (parts.where(F.col("kind") < len(STRONG)).union(linked)
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return (rows.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))
