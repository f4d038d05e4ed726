"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    size,
)

from markloom.llm.chat_snapshots import render_maximal_conversations
from markloom.llm.corpus import in_fold, read_table
from markloom.llm.curriculum import Curriculum, build_round_robin_schedule
from markloom.llm.decontamination import flag_contaminated
from markloom.llm.language_model import score_likelihood
from markloom.llm.licence_templates import BASE_PHRASES, LICENCE_TEMPLATES
from markloom.llm.licences import scan_licences
from markloom.llm.neighbours import nearest_neighbours
from markloom.llm.page_archives import describe_pages, write_pages
from markloom.llm.prefix_join import jaccard_classes
from markloom.llm.quality import score_quality, train_quality_model
from markloom.llm.toxicity import score_toxicity, train_toxicity_chain
from markloom.llm.warc import normalise_archives, read_index, read_records
from markloom.workspace import resolve_output_folder

# Source weight schedules over training, with means of 5, 2 and 1: high weights decay while low weights ramp up.
FADING_CURVES = (
    ((0.0, 7.0), (1.0, 3.0)),
    ((0.0, 1.5), (0.5, 2.5), (1.0, 1.5)),
    ((0.0, 0.25), (1.0, 1.75)),
)


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a hidden Markov language model trained on six of seven folds."""
    return score_likelihood(
        read_table(spark, tables, "documents"), held_out=in_fold(7, 2)
    )


def rendered_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Render conversations for training, dropping any that is a prefix of another."""
    return render_maximal_conversations(read_table(spark, tables, "conversations"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for overall and per-category toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(5, 0)
    chain = train_toxicity_chain(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    return score_toxicity(docs, chain).withColumn("held_out", held_out)


def curriculum_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix sources on a weight schedule and report how much of each document is consumed, and when."""
    docs = read_table(spark, tables, "documents")
    return Curriculum(docs, build_round_robin_schedule(docs, FADING_CURVES)).usage()


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(3, 1)
    model = train_quality_model(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, make the archives seekable, and read every record back through the index."""
    output_dir = resolve_output_folder(spark, output, "page-archives")
    monolithic = write_pages(
        read_table(spark, tables, "pages"), f"{output_dir}/monolithic"
    )
    return describe_pages(
        read_records(
            read_index(normalise_archives(monolithic, f"{output_dir}/seekable"))
        )
    )


def licence_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licences declared in each document and report the count and positions of base phrase matches."""
    scanned = scan_licences(read_table(spark, tables, "documents"), LICENCE_TEMPLATES)
    base_template_ids = [LICENCE_TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(base_template_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 80% on five-word shingles."""
    return jaccard_classes(read_table(spark, tables, "documents"), width=5, percent=80)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
