"""The operations applied to a folder of tables. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.llm.language import fit_languages, predict_language
from logrules.llm.mixing import mix
from logrules.llm.neighbours import in_steps, top_neighbours
from logrules.llm.pieces import encode_pieces
from logrules.llm.quality import judge
from logrules.llm.sharding import shuffle_into_shards
from logrules.llm.simhash import near_duplicates
from logrules.llm.token_files import read_token_files, write_token_files
from logrules.llm.suffixes import drop_repeats
from logrules.llm.toxicity import fit_lexicon, toxicity
from logrules.llm.warc import captures, normalise_archives, read_archives, write_streams
from logrules.llm.words import tokenizer_file
from logrules.session import new_run_dir, table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _in_fold(folds: int, held: int) -> Column:
    """Whether a document is held out from learning, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held, F.lit(False))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mix(_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs, held_out = _documents(spark, tables_dir), _in_fold(4, 2)
    model = fit_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(docs, *model).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle over 8 shards of equal row counts."""
    text = F.col("text").cast("binary")
    docs = _documents(spark, tables_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over 3-word shingles."""
    return near_duplicates(_documents(spark, tables_dir), shingle=3).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs, held_out = _documents(spark, tables_dir), _in_fold(5, 0)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    lexicon = fit_lexicon(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, lexicon).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to packed files and read them back."""
    files = write_token_files(_documents(spark, tables_dir), new_run_dir(spark, "tokens"),
                              tokenizer_file("word_bpe_49k.json"))
    return read_token_files(files)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, by thresholds of its language and source."""
    return judge(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, in steps of 1/64."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select(
        "vec_id", in_steps(F.col("embedding"), 64).alias("vector"))
    return top_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, normalise the archives and read each record back at its offset."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    streams = write_streams(captures(pages), new_run_dir(spark, "streams"))
    return read_archives(normalise_archives(streams, new_run_dir(spark, "archives")), payloads=False)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    ids = encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return _documents(spark, tables_dir).select("doc_id", ids.alias("found")) \
        .select("doc_id", F.size("found.ids").alias("n_ids"), "found.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that also stand elsewhere."""
    return drop_repeats(_documents(spark, tables_dir), length=200).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
