"""From raw documents to token ids: five stages, each written as a table that the next one reads.

    documents -> known language -> good quality -> one of each near-duplicate group
              -> mixed by source -> token ids

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return
the columns they were given. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.llm.language import UNDETERMINED, fit_languages, predict_language
from logrules.llm.mixing import take_mix
from logrules.llm.pieces import encode_pieces
from logrules.llm.quality import keep_good
from logrules.llm.simhash import drop_near_duplicates
from logrules.llm.words import tokenizer_file
from logrules.session import new_run_dir, table_path

PIECES = "piece_bpe_32k.model"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter, and those where no language has half of the probability."""
    model = fit_languages(docs, tokenizer_file(PIECES))
    found = docs.select(F.struct(*docs.columns).alias("row"), predict_language(docs, *model).alias("found"))
    return found.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= 0.5)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or stand out from their language and source."""
    return keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one text of each group whose SimHash fingerprints differ in 2 bits or fewer."""
    return drop_near_duplicates(docs, shingle=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for: not at all, once or twice."""
    return take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids."""
    return docs.select("doc_id", "lang", "source",
                       encode_pieces(F.col("text"), tokenizer_file(PIECES)).getField("ids").alias("ids"))


STAGES = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("without near duplicates", without_near_duplicates),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
