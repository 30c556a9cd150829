"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. To run
the full pipeline: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.jobs import TRAINING_MIXTURE, read_corpus_table, store_tokens
from wakeline.llm.mixing import mix_documents
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.quality import drop_low_quality
from wakeline.session import build_session
from wakeline.sources.outputs import resolve_output_folder
from wakeline.sources.tables import fingerprint_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    Null and empty texts are dropped, long texts are evaluated in full, and duplicate rows get the
    same result. This stage and the next three preserve extra columns and return an empty
    DataFrame for empty input.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group.

    Duplicate rows are reduced to one. A row with a null ID or no words never matches another.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mixture.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return mix_documents(docs, TRAINING_MIXTURE)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and return a manifest of each document's location, length and checksum.

    Every row is written; a null or empty text produces only the end token. Empty input returns an
    empty manifest.
    """
    return store_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token manifest.

    Each stage is checkpointed to the table ``stages/<name>`` in the output directory, which the
    next stage reads. Token files are written to ``tokens``. See each stage for how it handles
    nulls, duplicate rows and extra columns; a stage's output may be empty. A rerun with the same
    output directory and input tables resumes after the last completed stage.
    """
    output = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    fingerprint = fingerprint_tables(spark, sf_dir, "documents", "benchmark")
    *prep_stages, (last_name, last_stage) = STAGES
    for name, stage in [
        *prep_stages,
        (last_name, partial(last_stage, output_dir=output.uri)),
    ]:
        checkpoint = output / "stages" / name
        docs = checkpoint.resume_table(fingerprint, partial(stage, spark, docs, sf_dir))
        fingerprint += f" {checkpoint.current().name}"
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
