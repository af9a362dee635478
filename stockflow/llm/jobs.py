"""Runnable corpus jobs: each takes a session and the folder of the tables, and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.alignment import ByteVocabulary, PieceVocabulary, align_tokenizers
from stockflow.llm.contamination import find_contamination
from stockflow.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from stockflow.llm.jaccard_join import similar_groups
from stockflow.llm.language import identify_language, train_language_model
from stockflow.llm.mixing import mix_sources
from stockflow.llm.near_copies import near_copy_groups
from stockflow.llm.quality import quality_report
from stockflow.llm.repeats import remove_repeats
from stockflow.llm.secrets import example_findings, find_candidates, judge_candidates, train_secret_filter
from stockflow.llm.toxicity import score_toxicity, train_toxicity
from stockflow.llm.url_rules import judge_urls

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(count: int, number: int) -> Column:
    """Whether a document lies in the given one of ``count`` folds, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count == number


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.filter(~_fold(5, 0)))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", _fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold of four is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_fold(4, 2)))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", _fold(4, 2).alias("held_out"), "lang_pred", "score"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets overlap by at least 85 percent."""
    return near_copy_groups(_table(spark, data_dir, "documents"), percent=85)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, repetition and perplexity of every document, and whether it is kept."""
    return quality_report(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 1, 2 and 3 takes."""
    return (mix_sources(_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides about every page's url, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string of the documents with the forest's verdict; the string itself appears only as its hash."""
    model = train_secret_filter(example_findings(spark))
    found = judge_candidates(find_candidates(_table(spark, data_dir, "documents")), model)
    return found.select("doc_id", "position", F.length("candidate").alias("length"),
                        F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once the 50-byte strings of earlier documents are gone."""
    return remove_repeats(_table(spark, data_dir, "documents")).drop("kept_text")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart from its language."""
    return source_divergence(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets overlap by at least 80 percent."""
    return similar_groups(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document; TOKENIZER_DIR names their folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, data_dir, "documents"), ByteVocabulary(os.path.join(folder, "byte_bpe_50k.json")),
                            PieceVocabulary(os.path.join(folder, "piece_bpe_32k.model")))
