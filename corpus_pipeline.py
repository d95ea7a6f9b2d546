"""From raw documents to token ids for training, in five stages.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is stored and read
again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe_encoding import encode_documents
from marquee.llm.ngram_join import ngram_jaccard_join
from marquee.llm.quality_lines import clean_documents
from marquee.llm.source_mixing import mixed_corpus
from marquee.llm.suffix_dedup import remove_repeats
from marquee.sources.storage import checkpoint_root


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    rows = rows.withColumn("text", text)
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that lose too much or repeat themselves."""
    return _with_text(clean_documents(docs), F.col("text"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and repeated rows once."""
    first = ngram_jaccard_join(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents with nothing else go.

    Where a cut divides a character of several bytes, the rest of that character is left out.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeats(docs, carry=others)
    left = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, left).otherwise(F.regexp_replace(F.make_valid_utf8(left), "�", ""))
    cut = cut.select("doc_id", text.alias("text"), *[F.col("carried")[c].alias(c) for c in others])
    return _with_text(cut, F.col("text"), docs.columns).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return _with_text(mixed_corpus(docs), F.col("text"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result in a new folder of the shared space."""
    folder = checkpoint_root(spark, f"corpus-pipeline-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
