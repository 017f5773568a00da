"""The operators applied to whole tables of a folder, with their production parameters.

Every function takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``
and ``labels.parquet``. Token ids come back as counts and checksums instead of the ids themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (collocations, html_text, license_scan, line_quality, packing, pieces, quality, repetition, simhash,
                        token_store, tokens, toxicity, url_filter, weighted_sampling)
from quarry.session import scratch_path
from quarry.tables import read

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _n_ids(ids: str) -> Column:
    return (F.length(ids) / 4).cast("bigint")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents, store the ids in Huffman-coded files, and check what the files give back."""
    folder = scratch_path(spark, "tokens")
    token_store.tokenize(read(spark, root, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"), end_id=2).write.option(
        "compression", "zstd").parquet(f"{folder}/ids")
    token_store.write_tokens(spark.read.parquet(f"{folder}/ids"), f"{folder}/files")
    return token_store.read_tokens(spark, f"{folder}/files").select(
        "doc_id", "start", _n_ids("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path with the longest list rule that fits, and the verdict."""
    return url_filter.judge(read(spark, root, "pages"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    return quality.judge(read(spark, root, "documents"), read(spark, root, "labels"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_scan.scan(read(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    both = pieces.encode_and_decode(read(spark, root, "documents"), tokens.tokenizer_file("piece_bpe_32k.model"))
    return both.select("doc_id", _n_ids("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of a document lies in the training windows, with its ids' checksum."""
    return packing.pack(docs, tokens.tokenizer_file("word_bpe_49k.json"), end_id=1, window=2048).select(
        "doc_id", "start", _n_ids("ids").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return packed_pieces(read(spark, root, "documents"))


def compared_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return weighted_sampling.compare_with_edits(read(spark, root, "documents"))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def scored_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of ``docs`` by a model of ``labelled`` documents; a third of all ids is never learned from."""
    weights = toxicity.fit(toxicity.sample_of(labelled, labels.filter(~_held_out())))
    return toxicity.score(docs, weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, with the sentences that cause it."""
    docs = read(spark, root, "documents")
    return scored_toxicity(docs, docs, read(spark, root, "labels"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the one with the most periods, and checksums of all runs and of the text without them."""
    found = repetition.collapse_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read(spark, root, "documents"))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality by its lines; a fifth of all ids is never learned from."""
    docs, held_out = read(spark, root, "documents"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    weights = line_quality.fit(line_quality.sample_of(docs, read(spark, root, "labels").filter(~held_out)))
    return line_quality.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"), "n_lines", "bad_lines")
