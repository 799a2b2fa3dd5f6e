"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the output of the previous stage, and ``sf_dir``, the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.

Null text is treated as empty and remains null in the output. Nulls in other columns and extra columns of any
name pass through unchanged. Both deduplication stages treat rows with the same ID as one document, and rows
with a null ID are never considered duplicates. Empty input produces empty output.

    python corpus_pipeline.py /data/corpus /data/packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.lines import drop_common_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import MIN_QUALITY, default_vocabulary, quality_model
from tillhouse.session import get_session
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. Keep all documents if there are no usable labels."""
    model = quality_model(docs, ParquetStore(spark, sf_dir).read("labels"))
    return drop_low_quality(docs, model, MIN_QUALITY) if model.examples else docs


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines shared by at least three documents and recompute ``n_chars``. Keep documents that become empty."""
    deduped_df = drop_common_lines(docs, min_chars=20, min_documents=3)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster (shingle Jaccard similarity >= 0.75)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return drop_contaminated(
        docs,
        ParquetStore(spark, sf_dir).read("benchmark"),
        window_words=13,
        min_share=0.05,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens."""
    return pack_documents(docs, default_vocabulary(), max_tokens=2048)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    workspace = Workspace(spark, "pipeline")
    docs = ParquetStore(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
