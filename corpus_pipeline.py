"""Documents to training mix in five stages, each written as Parquet and read back by the next.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of the documents.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.contamination import find_contamination
from stockflow.llm.mixing import mix_sources
from stockflow.llm.near_copies import near_copy_groups
from stockflow.llm.secrets import example_findings, mask_secrets, train_secret_filter
from stockflow.llm.toxicity import score_toxicity, train_toxicity
from stockflow.operators.lineage import cut_lineage


def _row_key() -> Column:
    """The document's id; rows without one are told apart by their text."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half, with a model learned from the labelled ones."""
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(docs, model, name="_toxicity", keep_text=True)
    return scored.filter("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id; of rows that share an id, one."""
    copies = near_copy_groups(docs).filter("NOT kept").select("doc_id").distinct()
    again = Window.partitionBy(_row_key()).orderBy("text")
    return (docs.join(copies, "doc_id", "left_anti").withColumn("_again", F.row_number().over(again))
            .filter("_again = 1 OR doc_id IS NULL").select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = find_contamination(docs.select(_row_key().alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = found.select(F.col("doc_id").alias("_hit")).distinct()
    return docs.withColumn("_key", _row_key()).join(hit, F.col("_key") == F.col("_hit"), "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    clean = mask_secrets(docs, train_secret_filter(example_findings(spark)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix; ``copies`` says how often each is taken, in place of an earlier column of that name."""
    docs = docs.drop("copies")
    taken = (mix_sources(docs).filter("copies > 0").groupBy("source", "doc_id").agg(F.first("copies").alias("copies"))
             .select(F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id"), "copies"))
    same = docs["source"].eqNullSafe(taken["_source"]) & docs["doc_id"].eqNullSafe(taken["_doc_id"])
    return docs.join(taken, same).drop("_source", "_doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
