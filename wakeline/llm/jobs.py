"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.alignment_digests import digest_alignments
from wakeline.llm.chat import format_conversations, wrap_text_as_parts
from wakeline.llm.decontamination import build_contamination_report
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.main_text import extract_main_text
from wakeline.llm.mixing import Mixture, plan_mixture
from wakeline.llm.near_duplicates import group_near_duplicates
from wakeline.llm.quality import assess_quality
from wakeline.llm.simhash import simhash_groups
from wakeline.llm.token_alignment import TokenizerPair, count_links, score_links
from wakeline.llm.token_files import read_token_files, write_token_files
from wakeline.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from wakeline.llm.warc import index_records, read_archive_chunks, write_archives
from wakeline.llm.whitening import fit_whitening, identity_error
from wakeline.sources.outputs import resolve_output_folder
from wakeline.workspace import materialize

TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.5, max_copies=2)

END_OF_DOCUMENT = 2

# Scale and offset used to quantize embedding values to integers before whitening.
EMBEDDING_STEPS, EMBEDDING_OFFSET = 64, 1_000_000

# Files of the tokenizers to align, relative to ``$TOKENIZER_DIR``.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and flag contaminated documents."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strictest license and all licenses detected in its text."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license",
        "terms",
        "coverage",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    plan = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality probability, and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's best-matching URL rule and whether the page is allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )
    return verdicts.drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and group, linked by Hamming distance <= 3."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Return the whitened coordinate of each embedding on each leading component.

    Values are first quantized to integers x. A vector is invalid if any value is too large for a
    double to represent exactly. Given ``n`` vectors with element-wise sums S, ``deviation`` is the
    exact sum of (n * x - S) ** 2, or null on 64-bit overflow. ``explained`` is the explained
    variance ratio, and ``identity_error`` is the output covariance's distance from the identity.
    """
    scaled_sql = f"{EMBEDDING_STEPS} * double(entry)"
    is_exact_sql = f"abs({scaled_sql}) < {2**52}"
    quantized_sql = f"transform(embedding, entry -> if({is_exact_sql}, floor({scaled_sql}) + {EMBEDDING_OFFSET}, NULL))"
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr("vec_id", "embedding", f"{quantized_sql} AS x")
    model = fit_whitening(vectors, "x", n_components)
    whitened = vectors.withColumn("whitened", model.whiten("x"))
    error = (
        identity_error(whitened, "whitened", len(model.variances)) if model.n else None
    )

    is_valid_sql = f"size(embedding) = {len(model.mean)} AND forall(embedding, entry -> {is_exact_sql})"
    deviation = _exact_squared_deviation(vectors.filter(is_valid_sql), model.n).alias(
        "deviation"
    )
    with_deviation = whitened.select("vec_id", deviation, "whitened")
    # A plain posexplode would make Spark whiten each vector again, just to filter on it.
    exploded = with_deviation.select("*", F.posexplode_outer("whitened")).filter(
        "pos IS NOT NULL"
    )
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _exact_squared_deviation(vectors: DataFrame, n: int) -> Column:
    """Return the squared distance between ``n * x`` and the sum of the ``n`` given vectors."""
    dimension_sums = (
        vectors.select(F.posexplode_outer("x")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = F.lit([total for _, total in sorted(dimension_sums.collect())]).cast(
        "array<long>"
    )
    centred = F.zip_with(
        "x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s)
    )
    return F.aggregate(
        centred, F.expr("0L"), lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document and score the links by corpus frequency."""
    file_options = zip((a_file, b_file), ALIGNED_TOKENIZERS)
    tokenizers = TokenizerPair.read(
        *(
            override or Path(os.environ["TOKENIZER_DIR"], default)
            for override, default in file_options
        )
    )
    digests = materialize(
        digest_alignments(read_corpus_table(spark, data_dir, "documents"), tokenizers)
    )
    scored = score_links(digests, count_links(digests, tokenizers), tokenizers)
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scored.select("doc_id", *count_cols, "groups_sha256")


def tokenize_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files under ``tokens`` and return an index of their contents."""
    return store_tokens(read_corpus_table(spark, data_dir, "documents"), output_dir)


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum."""
    path = (resolve_output_folder(docs.sparkSession, output_dir) / "tokens").uri
    write_token_files(docs, path, END_OF_DOCUMENT)
    stored_tokens = read_token_files(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``archives`` and return an index of their records."""
    path = (resolve_output_folder(spark, output_dir) / "archives").uri
    folder = write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return index_records(read_archive_chunks(spark, folder))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training text, with the spans used to compute the loss."""
    return format_conversations(
        wrap_text_as_parts(read_corpus_table(spark, data_dir, "conversations"))
    )
