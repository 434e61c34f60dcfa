"""From raw documents to packed training sequences, one written table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontamination import contaminated, find_passages
from weft.llm.near_duplicates import near_duplicate_groups
from weft.llm.packing import pack, write_buckets
from weft.llm.quality_rules import judge
from weft.llm.rule_ensemble import fit_quality, score
from weft.session import run_dir
from weft.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge(docs, stats="_rule_stats", base_failed="_rule_failed", kept="_rule_kept")
    return judged.where("_rule_kept").select(*docs.columns)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good text.

    It is fitted on labelled documents of the whole corpus: earlier stages leave too few poor ones to learn from.
    """
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score(docs, model, name="_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies; those without an id all stay."""
    groups = near_duplicate_groups(docs).where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")).where("_kept").checkpoint()
    known = docs.join(groups, F.col("doc_id") == F.col("_id"))
    once = known.where("_rows = 1").select(*docs.columns)
    repeated = known.where("_rows > 1").dropDuplicates(["doc_id"]).select(*docs.columns)
    return once.unionByName(repeated).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    spoilt = found.where(contaminated()).select("doc_id").distinct()
    return docs.join(spoilt, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each reads what the one before has written.

    The sequences are written with one folder for each length, ready for batches without padding.
    """
    path = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        write = write_buckets if stage is pack_sequences else lambda rows, to: rows.write.parquet(to)
        write(kept, f"{path}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{path}/{number}")
    return docs
