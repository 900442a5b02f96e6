"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again, so a lost executor never sets the pipeline
back by more than one stage.  All stages but the last return the columns of the
documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.line_dedup import drop_repeated_lines
from cartlens.llm.mixing import in_mixed_order
from cartlens.llm.packing import default_vocabulary, pack_documents
from cartlens.llm.quality import keep_good
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, predicts to be good."""
    return keep_good(docs, read_table(spark, root, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that repeat elsewhere; a document of nothing else goes."""
    kept = drop_repeated_lines(docs).where("text != '' or removed_lines = 0 or text is null")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in an order that mixes the sources by weights between equal ones and their sizes."""
    return in_mixed_order(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The places of all documents' pieces in sequences of 1024 tokens; in order of their ids, these mix the sources in the same way.

    Stored documents may be read in any order, so they are put in mixed order here.
    """
    return pack_documents(in_mixed_order(docs), default_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name)
    return docs
