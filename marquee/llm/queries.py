"""The corpus operators over a folder of tables: each function takes ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe_encoding import encode_documents
from marquee.llm.language_filters import fit_language_filters, identify_languages
from marquee.llm.metric_tree import largest_products
from marquee.llm.nearest_vectors import nearest_vectors
from marquee.llm.ngram_join import ngram_jaccard_join
from marquee.llm.ngram_scores import score_texts
from marquee.llm.periodic_runs import collapse_runs
from marquee.llm.quality_lines import measure_documents
from marquee.llm.source_divergence import source_divergence
from marquee.llm.source_mixing import mix_documents
from marquee.llm.suffix_dedup import remove_repeats
from marquee.llm.toxicity import fit_toxicity, score_toxicity
from marquee.llm.url_rules import UrlRule, judge_urls

# Longest match wins between these; hosts include their subdomains.
PAGE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and the verdict of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return measure_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def bpe_round_trip(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the decoded text."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = encode_documents(_table(spark, source_dir, "documents"), path)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return mix_documents(_table(spark, source_dir, "documents"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(_fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out quarter."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    filters = fit_language_filters(docs.where(_fold(4) != 2))
    return identify_languages(docs, filters).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group and number of similar documents of every document."""
    return ngram_jaccard_join(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    cut = remove_repeats(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model learned outside the held-out fifth."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return score_texts(docs, _fold(5) != 1).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many runs of repeating words each document has, the most repeated one, and digests of the rest.

    The most repeated run has the greatest length for its period; of equal ones, the first.
    """
    runs = collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    most = runs.select("*", F.array_max(ranked).alias("most"), F.array_join(lines, "").alias("lines"))
    start, length, period = -F.col("most.start"), F.col("most.length"), -F.col("most.period")
    return most.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words mark each."""
    return source_divergence(_table(spark, source_dir, "documents"))


def vector_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five other vectors with the largest inner product with every fiftieth one."""
    return largest_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
