"""Run each operator with its production settings, given a Spark session and the table directory ``sf_dir``.

Each query returns a report with one row per input row, using digests in place of text. Where a query can be
expressed in plain SQL, a constant next to it holds the DuckDB equivalent, and the tests compare the two.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boosting import Forest
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import in_fold
from tillhouse.llm.embeddings import cluster_embeddings
from tillhouse.llm.jaccard import cluster_near_duplicates
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import fit_quality_model, score_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.tokens import Vocabulary
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.sources.folder import ParquetStore

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        word_by_word=True,
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> Forest:
    """Train the quality classifier with a quarter of the labels held out."""
    return fit_quality_model(documents, labels.filter(~in_fold(4, 2)))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and report the result for each document."""
    return remove_repeats(
        ParquetStore(spark, sf_dir).read("documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    store = ParquetStore(spark, sf_dir)
    documents = store.read("documents")
    scores = score_quality(documents, quality_model(documents, store.read("labels")))
    return _select_predictions(scores, in_fold(4, 2), MIN_QUALITY)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        ParquetStore(spark, sf_dir).read("documents"), held_out=in_fold(7, 2), order=3
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard threshold of 0.75 over five-word shingles."""
    return cluster_near_duplicates(
        ParquetStore(spark, sf_dir).read("documents"), shingle_words=5, threshold=0.75
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    store = ParquetStore(spark, sf_dir)
    contamination = find_contamination(
        store.read("documents"),
        store.read("benchmark"),
        window_words=13,
        min_share=0.05,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained with a fifth of the labels held out."""
    store = ParquetStore(spark, sf_dir)
    documents = store.read("documents")
    scores = score_toxicity(
        documents,
        fit_toxicity_model(documents, store.read("labels").filter(~in_fold(5, 0))),
    )
    return _select_predictions(
        scores,
        in_fold(5, 0),
        MIN_TOXICITY,
        F.size("offending").cast("long").alias("n_offending"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    return pack_documents(
        ParquetStore(spark, sf_dir).read("documents"),
        default_vocabulary(),
        max_tokens=2048,
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines of at least 20 characters found in three or more documents, and report per document."""
    deduplicated = dedup_lines(
        ParquetStore(spark, sf_dir).read("documents"), min_chars=20, min_documents=3
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(ParquetStore(spark, sf_dir).read("pages"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(
        ParquetStore(spark, sf_dir).read("embeddings"), threshold=0.95
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, min_score: float, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns
    )
