"""Document fingerprints from closed syncmers over words.

A k-mer here is ``WORDS`` consecutive words.  It is a closed syncmer when the smallest of
its words' hashes stands first or last in it.  Whether a k-mer is chosen depends on nothing
outside it, so an edit disturbs only the anchors it touches, and two texts that share a
passage share the anchors inside it, in the same order and at the same distances.

A fingerprint keeps a fixed share of the anchors, those with the smallest hashes, and their
positions.  Common anchors count when others lie at the same distance from them in both
texts.  Their share estimates how much of the two texts is common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.scripts import UNSPACED

WORDS = 4
#: Texts with fewer words than ``FEW`` also have every run of ``RUN`` characters as an anchor.
FEW, RUN = 24, 4
#: Anchors that a fingerprint keeps at least, and the hash up to which it keeps all: a quarter of them.
KEPT, ALL_TO = 64, "3fffffffffff"
#: Hex digits that a fingerprint spends on an anchor's hash and on its position, which starts anew after the last number.
DIGITS, PLACE = 12, 6
#: A word is an ideograph or a run of other visible characters, in pieces of at most 24.
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,24}}"


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the text's anchors as structs of ``position`` (in words, from 1) and ``hash``.

    A text with fewer than ``WORDS`` words has one anchor, of all its words; one without
    words, or null, has none.  An edit can touch all the anchors of a text with few words, so
    its runs of characters are anchors too, with positions in characters.
    """
    words, last = "__words", F.size("__words") - WORDS + 1
    hashed = docs.withColumn(words, F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))

    def closed(start: Column) -> Column:
        least = F.array_min(F.slice(words, start, WORDS))
        return (F.element_at(words, start) == least) | (F.element_at(words, start + WORDS - 1) == least)

    def anchor(start: Column) -> Column:
        return F.struct(start.alias("position"), F.xxhash64(F.slice(words, start, WORDS)).alias("hash"))

    chosen = F.transform(F.filter(F.sequence(F.lit(1), last), closed), anchor)
    short = F.filter(F.array(anchor(F.lit(1))), lambda x: F.size(words) > 0)
    runs = F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{RUN}}}))"), F.lit(1)), lambda x, i: F.struct((i + 1).alias("position"), F.xxhash64(x).alias("hash")))
    few = F.when((F.size(words) > 0) & (F.size(words) < FEW), runs).otherwise(F.array().cast("array<struct<position:int,hash:bigint>>"))
    return hashed.withColumn(name, F.concat(F.when(last >= 1, chosen).otherwise(short), few)).drop(words)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(anchors: Column) -> Column:
    """The kept anchors by ascending hash, each as its hash and first position in hex; empty without anchors."""

    def entry(x: Column) -> Column:
        place = F.lpad(F.hex(F.pmod(x["position"], F.lit(16**PLACE))), PLACE, "0")
        return F.lower(F.concat(F.substring(F.lpad(F.hex(x["hash"]), 16, "0"), 1, DIGITS), place))

    def firsts(found: Column) -> Column:
        return F.filter(found, lambda x, i: (i == 0) | (F.substring(x, 1, DIGITS) != F.substring(F.get(found, i - 1), 1, DIGITS)))

    different = _once(F.sort_array(F.transform(anchors, entry)), firsts)
    return F.array_join(F.filter(different, lambda x, i: (i < KEPT) | (F.substring(x, 1, DIGITS) <= ALL_TO)), "")


def likeness(first: Column, second: Column) -> Column:
    """From 0 to 1: the share of common anchors in like positions among all that both fingerprints would keep.

    A common anchor counts when another one has moved as far, or when it is the only one.
    Two empty fingerprints are alike (1), an empty one and another are not (0).
    """

    def complete_to(x: Column) -> Column:
        last = F.substring(x, -(DIGITS + PLACE), DIGITS)
        return F.when(F.length(x) >= KEPT * (DIGITS + PLACE), F.greatest(last, F.lit(ALL_TO))).otherwise("g")

    def entries(x: Column, side: int) -> Column:
        return F.transform(F.regexp_extract_all(x, F.lit(f".{{{DIGITS + PLACE}}}"), F.lit(0)), lambda e: F.struct(
            F.substring(e, 1, DIGITS).alias("hash"), F.lit(side).alias("side"), F.conv(F.substring(e, DIGITS + 1, PLACE), 16, 10).cast("int").alias("place")))

    def moves(found: Column) -> Column:
        pairs = F.filter(F.transform(found, lambda x, i: F.when(
            x["hash"] == F.get(found, i + 1)["hash"], F.pmod(F.get(found, i + 1)["place"] - x["place"], F.lit(16**PLACE)))), lambda x: x.isNotNull())
        return F.struct(F.size(found).alias("n"), F.sort_array(pairs).alias("moves"))

    def share(x: Column) -> Column:
        n = F.size(x["moves"])
        alike = F.filter(x["moves"], lambda m, i: (n == 1) | F.coalesce(m == F.get(x["moves"], i + 1), F.lit(False)) | F.coalesce(m == F.get(x["moves"], i - 1), F.lit(False)))
        return F.size(alike) / F.greatest(x["n"] - n, F.lit(1))

    limit = F.least(complete_to(first), complete_to(second))
    both = _once(limit, lambda to: F.filter(F.concat(entries(first, 0), entries(second, 1)), lambda e: e["hash"] <= to))
    return F.when(first == second, F.lit(1.0)).otherwise(_once(_once(F.sort_array(both), moves), share))


def with_next(docs: DataFrame, columns: list[str], blocks: int | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda x: x) -> DataFrame:
    """Add ``next_<column>`` from the document that follows by ``doc_id``; the first follows the last.

    The corpus is cut into ranges of ``doc_id`` that begin at ids found by quantiles.  The
    document that begins a range is also sent to the range before, so each range is complete
    in itself and no row passes through one task.  Rows with equal ``doc_id`` follow each
    other by their columns, and rows without one come first.  ``blocks`` defaults to several
    for each shuffle partition, so partitions get about equal shares.  ``prepare`` can add
    columns to the rows once they are dealt out, which spares these the shuffle.
    """
    blocks = blocks or max(1024, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select(F.col("doc_id").cast("bigint")).agg(
        F.min("doc_id"), F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()
    starts = sorted({x for x in [cuts[0], *(cuts[1] or [])] if x is not None}) or [0]
    begins = F.array(*(F.lit(x).cast("bigint") for x in starts))
    block = F.greatest(F.size(F.filter(begins, lambda x: x <= F.col("doc_id"))), F.lit(1))
    before = F.when(F.col("__block") == 1, len(starts)).otherwise(F.col("__block") - 1)
    placed = docs.withColumn("__block", block)
    is_first = F.coalesce(F.element_at(begins, F.col("__block")) == F.col("doc_id"), F.lit(False))
    own = F.struct(F.lit(0).alias("guest"), F.col("__block").alias("block"))
    sent = F.when(is_first, F.array(own, F.struct(F.lit(1).alias("guest"), before.alias("block")))).otherwise(F.array(own))
    order = Window.partitionBy("__to").orderBy("__guest", F.col("doc_id").asc_nulls_first(), *columns)
    followed = placed.withColumn("__at", F.explode(sent)).select(*docs.columns, F.col("__at.guest").alias("__guest"), F.col("__at.block").alias("__to"))
    followed = prepare(followed.repartition("__to"))
    ahead = F.lead(F.struct(*columns)).over(order)
    return followed.withColumn("__next", ahead).where("__guest = 0").select(
        *(x for x in followed.columns if x not in ("__guest", "__to")), *(F.col("__next")[x].alias(f"next_{x}") for x in columns))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column; equal texts have equal fingerprints."""
    return with_anchors(docs, text, "__anchors").withColumn(name, fingerprint(F.col("__anchors"))).drop("__anchors")


def edit_sensitivity(docs: DataFrame, share: int = 4) -> DataFrame:
    """How far each document's fingerprint moves when a part of its text is replaced.

    The last ``1 / share`` of a text's characters gives way to the first as many of the next
    document's.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and
    their likeness, ``near_edited``, beside that to the next document's, ``near_next``.  A
    null text is an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(texts, ["text", "fingerprint"], prepare=lambda x: with_fingerprint(x, "text", "fingerprint"))
    size = F.length("text")
    cut = F.floor(size / share).cast("int")
    edited = pairs.withColumn("n_chars", size).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut)))
    marked = with_fingerprint(edited, "edited", "edited_fingerprint")
    return marked.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
