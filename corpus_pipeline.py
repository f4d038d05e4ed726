"""Build an ordered training stream from raw documents: ``python corpus_pipeline.py [--resume] TABLES OUTPUT``.

Each stage reads the full output of the previous stage and is written to Parquet before the next one starts.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from markloom import build_session
from markloom.llm.corpus import read_table
from markloom.llm.curriculum import Curriculum, build_round_robin_schedule
from markloom.llm.decontamination import drop_contaminated
from markloom.llm.prefix_join import drop_near_duplicates
from markloom.llm.quality import drop_low_quality, train_quality_model
from markloom.llm.queries import FADING_CURVES
from markloom.llm.toxicity import drop_toxic, train_toxicity_chain
from markloom.sources.filesystem import ManagedFolder, list_names, rename
from markloom.workspace import resolve_output_folder, temporary_tables

log = logging.getLogger("markloom.corpus_pipeline")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Rows are scored independently; null text counts as empty."""
    return drop_low_quality(
        docs, train_quality_model(*_load_labelled_corpus(spark, sf_dir))
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier chain flags as toxic. Rows are scored independently; null text counts as empty."""
    return drop_toxic(docs, train_toxicity_chain(*_load_labelled_corpus(spark, sf_dir)))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest document id per cluster.

    Texts that are null or have no words are never treated as duplicates. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents containing a benchmark item. Rows with null or empty text or a null id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and put the documents in training order.

    A null source is treated as a separate source, texts that are null or have no words are skipped, and duplicate
    rows count once. Training stream columns, such as ``step`` and ``size``, overwrite input columns of the same name.
    """
    return Curriculum(
        docs, build_round_robin_schedule(docs, FADING_CURVES)
    ).training_stream()


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_copies", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, write each result to ``<output>/<stage>``, and return the final result.

    Existing stage output is never overwritten: `FileExistsError` is raised before any stage runs.
    With ``resume``, stages completed by an interrupted run on the same tables are loaded instead of recomputed.
    """
    folder = resolve_output_folder(spark, output, "corpus")
    existing = set(list_names(spark, folder))
    pending = [name for name, _ in STAGES]
    while resume and pending and pending[0] in existing:
        pending.pop(0)
    if conflicts := [name for name in pending if name in existing]:
        raise FileExistsError(
            f"{folder} already holds {', '.join(conflicts)}, which this run would have to write."
        )

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if name in pending:
            with temporary_tables():
                _write_atomically(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
        log.info("Stage %s left %d rows", name, docs.count())
    return docs


def _write_atomically(rows: DataFrame, path: str) -> None:
    """Write to a staging folder, then rename to ``path``, so a resumed run never reads partial output."""
    staging_folder = ManagedFolder(
        rows.sparkSession, f"{path}-unfinished-{uuid.uuid4().hex}"
    )
    try:
        rows.write.parquet(f"{staging_folder.path}/rows")
        rename(rows.sparkSession, f"{staging_folder.path}/rows", path)
    finally:
        staging_folder.remove()


def _load_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the original documents and labels for classifier training, including rows dropped by earlier stages."""
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder for each stage's result")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage that is in the output",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(build_session("markloom-corpus"), args.tables, args.output, args.resume)


if __name__ == "__main__":
    main()
