"""Corpus reports over a folder of Parquet tables; each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import (
    benchmark_overlap, fuzzy_lines, language, lexicon_bpe, packing, quality, ranked_search, simhash, syncmers, token_files, url_rules, vector_join, whitening)
from shopsight.session import scratch_path

#: Which hosts and paths to block or allow: action, host, path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def part_of(doc_id: str, parts: int):
    """The part, of ``parts`` equal ones, that a document falls in by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and each one's number of links."""
    return vector_join.similar_vectors(_table(spark, tables, "embeddings"), 0.9)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus's token ids as Parquet, read them back and report each document's place and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, tables, "documents"), path, end_id=2)
    return token_files.checksums(token_files.read_token_files(spark, path))


def fingerprint_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited text's and to the next document's."""
    return syncmers.edit_sensitivity(_table(spark, tables, "documents"))


def distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without lines that repeat or nearly repeat elsewhere."""
    return fuzzy_lines.drop_repeated_lines(_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, with its checksum."""
    packed = packing.pack_documents(_table(spark, tables, "documents"), length=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict of the block and allow rules on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge_urls(_table(spark, tables, "pages"), rules)


def quality_model(spark: SparkSession, tables: str) -> quality.QualityModel:
    """A quality model of the labelled documents outside the held-out fifth."""
    labels = _table(spark, tables, "labels").where(part_of("doc_id", 5) != 0)
    return quality.learn_quality(_table(spark, tables, "documents"), labels)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and decision for every document; a fifth of them is held out from learning."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality_model(spark, tables), keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(part_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables, "documents"), words=3, max_bits=2)


def language_model(spark: SparkSession, tables: str) -> language.LanguageModel:
    """A language model of the documents outside the held-out quarter."""
    return language.learn_language(_table(spark, tables, "documents").where(part_of("doc_id", 4) != 2))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    named = language.with_language(docs, language_model(spark, tables), keep=["doc_id"])
    return named.select("doc_id", F.coalesce(part_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = lexicon_bpe.encode_documents(_table(spark, tables, "documents"))
    return lexicon_bpe.decode_documents(encoded).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is also in benchmark items, and a digest of which ones."""
    found = benchmark_overlap.with_overlap(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return ranked_search.ranked_search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), k=20)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 16 uncorrelated components of unit variance."""
    points = whitening.fixed_point(_table(spark, tables, "embeddings"), "embedding", scale=64, offset=1_000_000)
    return whitening.whitened(points, whitening.fit_whitening(points, most=16))
