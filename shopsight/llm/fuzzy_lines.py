"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their sets of ``SHINGLE`` consecutive characters.  A MinHash signature of the same
shingles is cut into bands, and lines that agree in a band share a bucket.

Each line of a bucket is first compared with two leaders of it by exact Jaccard similarity, unless
other buckets have joined them already.  Where
that leaves a bucket in several components, the lines outside its largest component are compared with
changing members of that one, for as long as this joins many.  What is still apart then, as lines that
share boilerplate without being similar, is compared with all lines of the bucket, in blocks.
Connected lines form a component, and one line of each component stays.

All of it is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.components import connected_components
from shopsight.llm.staging import Stages

SHINGLE = 5
#: All white space, which does not count at a line's ends.
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Minima in a signature and in each of its bands.  Every minimum is in two bands, and no two bands share more than two.
MINIMA, BAND = 48, 6
#: Leaders are changed while at least one in so many comparisons joins something.
WORTHWHILE = 20
#: Lines of a large bucket that are compared with as many others in one go.
BLOCK = 500
#: About so many shingles of a long line are looked at for its minima.
NEAR = 320
#: Bands are matched in these slices.  Lines joined by the first few need not be compared again for the others.
TURNS = (0, 2, 8, 16)


def _stripped(line: str) -> Column:
    """The column ``line`` without white space at its ends; looks closer only where an end is no visible ASCII character."""
    raw = F.col(line).cast("binary")
    ends = (F.substring(raw, at, 1).between(F.lit(b"!"), F.lit(b"~")) for at in (1, -1))
    return F.when(next(ends) & next(ends), F.col(line)).otherwise(F.btrim(line, F.lit(SPACE)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: ``doc_id``, ``text_id``, ``line_no`` from 0, ``line`` and its 64-bit ``line_id``."""
    text = F.col("text").cast("string")
    cut = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "raw"))
    return cut.select("doc_id", "text_id", "line_no", _stripped("raw").alias("line")).where("line <> ''").withColumn("line_id", F.xxhash64("line"))


def shingle_hashes(lines: DataFrame, line: str, name: str) -> DataFrame:
    """``lines`` with the array ``name``: a 64-bit hash of every shingle of ``line``; a line of up to ``SHINGLE`` characters is one shingle."""

    def hashes(wide: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(wide) - 4 * SHINGLE, F.lit(0)) + 1, F.lit(4))
        return F.transform(starts, lambda i: F.xxhash64(F.substring(wide, i, F.lit(4 * SHINGLE))))

    # Four bytes for each character, so that a shingle is found without counting characters.  The array of one binds
    # them to a variable: a column of their own can be put in its place by the optimizer and encoded again for every shingle.
    return lines.withColumn(name, F.transform(F.array(F.encode(line, "UTF-32")), hashes)[0])


def bands(lines: DataFrame) -> DataFrame:
    """The keys of every different line's bands by ``line_id``: hashes of ``BAND`` of its ``MINIMA``.

    A minimum is the shingle hash nearest to one of ``MINIMA`` points, which lie in cells of equal size.  In long
    lines hashes far from the points are left out first, as nearly every cell has a nearer one.
    """
    wide = lines.dropDuplicates(["line_id"]).select("line_id", F.encode("line", "UTF-32").alias("wide"))
    last = F.greatest(F.octet_length("wide") - 4 * SHINGLE, F.lit(0)) + 1
    near = (F.least(F.lit(1.0), F.lit(4.0 * NEAR) / last) * (1 << 58)).cast("bigint")
    placed = wide.select("line_id", "wide", near.alias("near"), F.explode(F.sequence(F.lit(1), last, F.lit(4))).alias("at"))
    hashes = placed.select("line_id", "near", "at", F.xxhash64(F.substring("wide", F.col("at"), F.lit(4 * SHINGLE))).alias("hash"))
    # The first ones always count: a long line may repeat a few shingles, all of them far from the points.
    hashes = hashes.where((F.col("hash").bitwiseAND(F.lit((1 << 58) - 1)) <= F.col("near")) | (F.col("at") <= 64))
    points = [(n << 58) - (n >> 5 << 64) for n in range(MINIMA)]
    minima = hashes.groupBy("line_id").agg(*(F.min(F.col("hash").bitwiseXOR(F.lit(x))).alias(f"m{n}") for n, x in enumerate(points)))
    keys = [(step, first) for step in (1, 5) for first in range(0, MINIMA, BAND)]
    return minima.select("line_id", F.array(*(
        F.xxhash64(F.lit(k), *(f"m{n * step % MINIMA}" for n in range(first, first + BAND))) for k, (step, first) in enumerate(keys))).alias("bands"))


def similarities(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the Jaccard ``similarity`` of the shingle sets of ``line_a`` and ``line_b``, in place of these."""
    both = shingle_hashes(shingle_hashes(pairs, "line_a", "__a"), "line_b", "__b")
    found = both.withColumn("similarity", F.size(F.array_intersect("__a", "__b")) / F.size(F.array_union("__a", "__b")))
    return found.drop("line_a", "line_b", "__a", "__b")


def _close(candidates: DataFrame, texts: DataFrame, similarity: float, stages: Stages) -> DataFrame:
    """The candidate pairs ``a`` and ``b`` whose lines are similar enough, stored."""
    one = texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    other = texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    pairs = candidates.select("a", "b").join(one, "a").join(other, "b")
    # Stored before the filter, which would otherwise work out the similarity a second time.
    return stages.write(similarities(pairs)).where(F.col("similarity") >= similarity - 1e-9).select("a", "b")


def parities(texts: DataFrame) -> DataFrame:
    """By ``line_id``, in ``cells``: a line's number ``n`` of different shingles, and for each of 256 cells whether an odd number of them falls in it.

    Two lines differ in no more cells than in shingles, which rules out most pairs exactly.
    """
    hashes = shingle_hashes(texts, "line", "hashes").select("line_id", F.explode(F.array_distinct("hashes")).alias("hash"))
    cell = hashes.select("line_id", F.expr("shiftleft(1L, int(hash & 63))").alias("bit"), F.expr("hash >> 6 & 3").alias("word"))
    words = (F.bit_xor(F.when(F.col("word") == n, F.col("bit")).otherwise(F.lit(0))).alias(f"w{n}") for n in range(4))
    return cell.groupBy("line_id").agg(F.count("*").alias("n"), *words).select("line_id", F.struct("n", "w0", "w1", "w2", "w3").alias("cells"))


def _pairs_in_blocks(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different components in a bucket that may be similar.

    ``members`` has ``bucket``, its ``size``, ``line_id``, ``component``, whether that is ``outside`` the
    bucket's largest one, and ``cells``.  Each pair has a line outside.  A bucket is dealt into blocks,
    and each two blocks meet in a place of their own, so no task gets a whole large bucket.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    line = F.struct("line_id", "component", "outside", "cells")
    dealt = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = dealt.where("outside").select("bucket", "block", every.alias("with"), line.alias("x"))
    other = dealt.select("bucket", every.alias("block"), F.col("block").alias("with"), line.alias("y"))
    apart = sum((F.bit_count(F.col(f"x.cells.w{n}").bitwiseXOR(F.col(f"y.cells.w{n}"))) for n in range(4)), F.lit(0))
    most = (1 - similarity) / (1 + similarity) * (F.col("x.cells.n") + F.col("y.cells.n")) + 1e-9
    once = ~F.col("y.outside") | (F.col("x.line_id") < F.col("y.line_id"))
    met = one.join(other, ["bucket", "block", "with"]).where(once & (F.col("x.component") != F.col("y.component")) & (apart <= most))
    return met.select(F.greatest("x.line_id", "y.line_id").alias("a"), F.least("x.line_id", "y.line_id").alias("b")).distinct()


def _still_split(placed: DataFrame) -> DataFrame:
    """The lines of buckets in several components, and whether each is ``outside`` its bucket's largest one.

    Buckets of up to three lines are left out: two leaders have seen every pair there.
    """
    sizes = placed.groupBy(F.col("bucket").alias("same"), "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("same").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("size")).where("top.n < size AND size > 3")
    joined = placed.select("bucket", "line_id", "component").join(largest, F.col("bucket") == F.col("same"))
    return joined.select("bucket", "size", "line_id", "component", (F.col("component") != F.col("top.component")).alias("outside"))


def _placed(met: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The lines of buckets with the ``component`` each belongs to so far."""
    if groups is None:
        return met.withColumn("component", F.col("line_id"))
    return met.join(groups, F.col("line_id") == F.col("node"), "left").select("bucket", "line_id", F.coalesce("component", "line_id").alias("component"))


def _asked(placed: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of a line and a leader of its bucket that are in different components."""
    lead = F.col("line_id").bitwiseXOR(F.col("bucket"))  # an order of its own in each bucket
    leaders = placed.groupBy(F.col("bucket").alias("same")).agg(
        F.min(lead).alias("first"), F.min_by("component", lead).alias("first_in"), F.max(lead).alias("last"), F.max_by("component", lead).alias("last_in"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    leader = F.explode(F.array(*(F.struct(F.col(x).bitwiseXOR(F.col("same")).alias("line_id"), F.col(f"{x}_in").alias("component")) for x in ("first", "last"))))
    pairs = placed.join(leaders, F.col("bucket") == F.col("same")).select("line_id", "component", leader.alias("leader")).where("component <> leader.component")
    return pairs.select(F.greatest("line_id", "leader.line_id").alias("a"), F.least("line_id", "leader.line_id").alias("b")).distinct()


def similar_lines(lines: DataFrame, stages: Stages, similarity: float = 0.8) -> DataFrame:
    """``(node, component)`` for every different line that has a near-duplicate; ``lines`` as from a corpus."""
    signed, shares = stages.write(bands(lines)), []
    for first, end in zip(TURNS, TURNS[1:]):
        members = signed.select("line_id", F.explode(F.slice("bands", first + 1, end - first)).alias("bucket")).repartition("bucket")
        shared = members.groupBy("bucket").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high").select("bucket")
        shares.append(stages.write(members.join(shared.hint("shuffle_hash"), "bucket", "left_semi").select("bucket", "line_id")))
    met = reduce(DataFrame.unionByName, shares)
    texts = stages.write(lines.select("line_id", "line").join(met.select("line_id").distinct(), "line_id", "left_semi").dropDuplicates(["line_id"]))
    links = groups = None
    for share in shares:
        found = _close(stages.write(_asked(_placed(share, groups))), texts, similarity, stages)
        links = found if links is None else links.unionByName(found)
        if groups is None or not found.isEmpty():
            groups = connected_components(links, "a", "b")
    left, turn = stages.write(_still_split(_placed(met, groups))), 0
    while not left.isEmpty():
        turn += 1
        order = F.struct(F.xxhash64("line_id", "bucket", F.lit(turn)), "line_id", "component")
        asked = left.where("NOT outside").groupBy(F.col("bucket").alias("same")).agg(F.array(F.min(order), F.max(order)).alias("leaders"))
        pairs = left.where("outside").join(asked, F.col("bucket") == F.col("same")).select("line_id", "component", F.explode("leaders").alias("leader"))
        pairs = stages.write(pairs.select(F.col("line_id").alias("a"), F.col("leader.line_id").alias("b"), "component", F.col("leader.component").alias("into")).distinct())
        found = _close(pairs, texts, similarity, stages)
        links = links.unionByName(found)
        merged = connected_components(pairs.join(found, ["a", "b"]).select("component", "into"), "component", "into")
        moved = left.join(merged.withColumnRenamed("component", "now"), F.col("component") == F.col("node"), "left")
        left = stages.write(_still_split(moved.select("bucket", "line_id", F.coalesce("now", "component").alias("component"))))
        if found.count() * WORTHWHILE < pairs.count():
            cells = parities(texts.join(left.select("line_id").distinct(), "line_id", "left_semi"))
            rest = stages.write(_pairs_in_blocks(left.join(stages.write(cells), "line_id"), similarity))
            links = links.unionByName(_close(rest, texts, similarity, stages))
            break
    return connected_components(links, "a", "b") if turn else groups


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one line of each group of similar lines, the first by ``doc_id`` and position.

    Lines are similar when the Jaccard similarity of their character shingles is
    ``similarity`` or more, directly or through other lines.  White space at a line's ends
    does not count, and blank lines stay.  ``text`` loses the other lines and ``n_chars``,
    where there is one, is the new length; all other columns and all rows stay.  A text
    that consists of repeated lines becomes empty; null and empty texts stay as they are.
    Rows without ``doc_id`` keep all their lines.  Rows that share one are told apart by their
    texts, and lose the same lines if these are equal too.
    """
    stages = Stages(docs.sparkSession, "lines")
    lines = _lines(docs)
    groups = similar_lines(lines, stages, similarity)
    places = stages.write(lines.select("doc_id", "text_id", "line_no", "line_id").join(groups, F.col("line_id") == F.col("node"), "left").select(
        F.struct("doc_id", "text_id", "line_no").alias("place"), F.coalesce("component", "line_id").alias("component")))
    repeated = stages.write(places.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("component").alias("same"), "first"))
    dropped = places.join(repeated, F.col("component") == F.col("same")).where(~F.col("place").eqNullSafe(F.col("first")))
    by_doc = stages.write(dropped.groupBy(F.col("place.doc_id").alias("__doc"), F.col("place.text_id").alias("__text")).agg(
        F.collect_set("place.line_no").alias("__dropped")))
    same = (docs["doc_id"] == F.col("__doc")) & (F.xxhash64(docs["text"].cast("string")) == F.col("__text"))
    joined = docs.join(by_doc, same, "left").withColumn("__lines", F.split("text", "\n"))
    stays = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stays, lambda i: F.get("__lines", i)), "\n"))
    changed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("__dropped").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)
