"""Read lines from folders of per-vessel CSV files, and stage deliveries into them."""

import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.limits import MAX_WHOLE_FILE_BYTES
from wakeline.operators.skew import with_position
from wakeline.operators.track_lines import split_lines, drop_header
from wakeline.storage import Location, resolve_in_task
from wakeline.workspace import materialize

# Subfolder names, keyed by whether the files are labelled.
FOLDERS = {True: "labelled", False: "unlabelled"}

# Target bytes per task when coalescing small input files, to avoid many small output files.
TASK_BYTES = 128 * 2**20


def read_track_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines from the ``labelled`` and ``unlabelled`` subfolders of ``path``."""
    labelled_df, unlabelled_df = (
        read_track_folder(spark, (Location(spark, path) / name).uri, is_labelled)
        for is_labelled, name in FOLDERS.items()
    )
    return labelled_df.unionByName(unlabelled_df)


def read_track_folder(spark: SparkSession, path: str, is_labelled: bool) -> DataFrame:
    """Read a track folder's data lines as ``file_id``, ``seq``, ``labelled`` and ``text``.

    ``file_id`` is the number in a file name such as ``17.csv``, or a hash of any other name. Small
    files are read whole, so their lines can be numbered without a shuffle. Files larger than
    ``MAX_WHOLE_FILE_BYTES`` are read in parallel splits.
    """
    file_name = F.col("_metadata.file_name")
    parsed_id = F.regexp_extract(file_name, r"\A(0|-?[1-9][0-9]*)\.csv\z", 1).try_cast(
        "bigint"
    )
    file_id = F.coalesce(parsed_id, F.xxhash64(file_name)).alias("file_id")
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES.of(spark)

    small_files = spark.read.text(path, wholetext=True).filter(~is_large)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        Location(spark, path).size() // TASK_BYTES,
    )
    lines = split_lines(
        small_files.select(file_id, F.col("value").alias("content")).coalesce(n_tasks)
    )
    large_file_lines = spark.read.text(path).filter(is_large)
    if not large_file_lines.isEmpty():
        lines = lines.unionByName(_number_split_lines(large_file_lines, file_id))
    return lines.select("file_id", "seq", F.lit(is_labelled).alias("labelled"), "text")


def _number_split_lines(lines: DataFrame, file_id: Column) -> DataFrame:
    """Number the data lines of files read in splits, matching the output of ``split_lines``.

    Spark's line reader strips the byte order mark (BOM), so a first line containing only a BOM
    looks blank. That line is not blank in the file and must still be treated as the header.
    """
    text = F.col("value").alias("text")
    split = F.col("_metadata.file_block_start").alias("split")
    path = F.when(split == 0, F.col("_metadata.file_path")).alias("path")
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = materialize(lines.select(file_id, text, split, row_id, path))

    first_line = F.min(F.struct("row", "text")).alias("opening")
    first_lines = indexed_df.filter("split = 0").groupBy("path").agg(first_line)
    # Collects at most one row per large file, and the driver has already listed those files.
    blank_lines = (
        first_lines.filter("trim(opening.text) = ''")
        .select("path", "opening.row")
        .collect()
    )
    bom_ids = [
        line.row
        for line in blank_lines
        if _starts_with_bom(lines.sparkSession, line.path)
    ]
    nonblank_df = indexed_df.filter(
        (F.trim("text") != "") | F.col("row").isin(bom_ids)
    ).drop("path")
    numbered_df = with_position(nonblank_df, ["file_id"], ["split", "row"], "place")
    return drop_header(numbered_df.drop("split", "row"))


def _starts_with_bom(spark: SparkSession, uri: str) -> bool:
    return Location(spark, unquote(uri)).read_bytes(len(BOM_UTF8)) == BOM_UTF8


def stage_deliveries(deliveries: DataFrame, folder: Location) -> DataFrame:
    """Write each delivery as ``<file_id>.csv`` in the labelled or unlabelled subfolder.

    Files are named by ID because a redelivery reuses the vessel's file name. All columns except
    ``content`` are written to the ``manifest`` table, which is returned.
    """
    root_uri = folder.address()
    for name in FOLDERS.values():
        (folder / name).make_folder()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark's writers cannot set output file names, so each task writes its files with Arrow.
        filesystem, base_path = resolve_in_task(root_uri)
        for batch in batches:
            files = zip(batch["file_id"], batch["labelled"], batch["content"])
            for file_id, is_labelled, content in files:
                subfolder = f"{base_path}/{FOLDERS[is_labelled.as_py()]}"
                # Readers skip hidden files, so a failed task never exposes a partial file.
                temp_path = f"{subfolder}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() or b"")
                filesystem.move(temp_path, f"{subfolder}/{file_id.as_py()}.csv")
            yield batch.drop_columns("content")

    manifest = deliveries.mapInArrow(write_files, deliveries.drop("content").schema)
    return (folder / "manifest").write_table(manifest)
