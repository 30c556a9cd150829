"""Jobs that ingest track files and maintain the point tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import track_lines
from wakeline.operators.inspection import preview, table_shapes
from wakeline.operators.reports import clean_signals
from wakeline.operators.revisions import (
    FILE_RECENCY,
    get_latest_groups,
    get_latest_tracks,
)
from wakeline.sources import track_files
from wakeline.sources.csv_files import (
    load_points_csv,
    read_points_csv,
    write_points_csv,
)
from wakeline.sources.csv_records import MAX_RECORD_BYTES
from wakeline.sources.outputs import resolve_output_folder, write_report
from wakeline.sources.stored_tables import GroupedUpsertTable
from wakeline.sources.tables import (
    POINT_TABLES,
    select_table_columns,
    union_sources,
    fingerprint_tables,
    read_points,
    read_table,
)
from wakeline.storage import Location
from wakeline.workspace import materialize, run_concurrently


def ingest_track_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in the ``labelled`` and ``unlabelled`` folders into two point tables.

    Returns one row per accepted line. Writes the tables to ``loaded``, quarantines rejected lines
    alongside them, and reports the table shapes and first rows. A rerun overwrites all three.
    """
    return _load_folders(resolve_output_folder(spark, output_dir), data_dir)


def ingest_track_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the deliveries in ``track_files`` as CSV folders and load them.

    Returns one row per accepted line, without deduplicating lines or redelivered files. A rerun on
    the same deliveries resumes after the last completed table.
    """
    output = resolve_output_folder(spark, output_dir)
    staging = _stage_delivery_folders(output, data_dir)
    return _load_folders(output, staging.uri, origin=staging.uri)


def point_tables_from_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the point tables from the ``labelled`` and ``unlabelled`` folders.

    Downstream jobs can use ``output_dir`` as their ``data_dir``. If a vessel appears in several
    files of a folder, its track comes from the file with the highest ``file_id``.
    """
    output = resolve_output_folder(spark, output_dir)
    tracks = get_latest_groups(
        _load_folders(output, data_dir), ["labelled", "ship"], ["file_id"]
    )
    return _store_point_tables(output, tracks)


def point_tables_from_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the point tables from each vessel's latest file in ``track_files``.

    Downstream jobs can use ``output_dir`` as their ``data_dir``. A rerun on the same deliveries
    resumes the previous run.
    """
    output = resolve_output_folder(spark, output_dir)
    staging = _stage_delivery_folders(output, data_dir)
    if all((output / name).current(staging.uri) for name in POINT_TABLES.values()):
        return read_points(spark, output.uri)
    points = _load_folders(output, staging.uri, origin=staging.uri)
    tracks = get_latest_tracks(points, (staging / "manifest").read_table())
    return _store_point_tables(output, tracks, origin=staging.uri)


def audit_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's accepted lines and rejections by reason, and check its name."""
    return track_lines.audit_deliveries(read_table(spark, data_dir, "track_files"))


def consolidated_points_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both point tables as CSV with a leading index column, and read them back.

    Non-finite numbers and empty strings become null; all other values round-trip unchanged. A
    rerun overwrites both exports.
    """
    output = resolve_output_folder(spark, output_dir)

    def round_trip(source: str) -> DataFrame:
        points = clean_signals(read_table(spark, data_dir, POINT_TABLES[source]))
        with (output / f"{source}_csv").new_version() as version:
            write_points_csv(points, version.uri)
        return read_points_csv(spark, version.uri, labelled=source == "train")

    tables = run_concurrently(spark, round_trip, POINT_TABLES)
    return union_sources(dict(zip(POINT_TABLES, tables)))


def point_table_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "train",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load a consolidated point CSV written by another tool, quarantining malformed records.

    ``data_dir`` is a CSV file or a folder of them. If ``source`` is ``train``, the data is labelled
    and written to ``train_points``; if ``test``, it has no gear column and is written to
    ``test_points``. Downstream jobs can use ``output_dir`` as their ``data_dir``. Rejected records
    are quarantined with their raw text under ``<source>_records``, and counted by rejection reason
    in a report of the same name.
    """
    if source not in POINT_TABLES:
        raise ValueError(f"source must be one of {', '.join(POINT_TABLES)}")
    output = resolve_output_folder(spark, output_dir)
    name = f"{source}_records"
    points = load_points_csv(
        output / name, str(data_dir), source == "train", max_record_bytes
    )
    fault_counts = (
        (output / name)
        .read_table("fault STRING")
        .fillna("none")
        .groupBy("fault")
        .count()
    )
    write_report(output, name, fault_counts.orderBy("fault"))
    return (output / POINT_TABLES[source]).write_table(points)


def merge_redelivered_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the labelled deliveries into the stored labelled points and return the table.

    A vessel's latest file, identified by ``file_id``, replaces its entire track. The table is
    seeded from ``train_points`` and updated by later runs. The result is independent of the order
    in which files are merged.
    """
    points = clean_signals(read_table(spark, data_dir, "train_points"))
    lines = track_lines.split_lines(
        read_table(spark, data_dir, "track_files").filter("labelled")
    )
    updates = track_lines.parse_valid_points(lines, "delivered_at")
    updates = updates.select(*points.columns, *FILE_RECENCY)

    location = resolve_output_folder(spark, output_dir) / "tracks"
    table = GroupedUpsertTable(location, updates.schema, ["ship"], FILE_RECENCY)
    null_delivery_columns = [
        "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
        "bigint(NULL) AS file_id",
    ]
    table.seed(points.selectExpr("*", *null_delivery_columns))
    table.upsert(get_latest_groups(materialize(updates), ["ship"], FILE_RECENCY))
    return table.read().drop("delivered_at")


def _load_folders(output: Location, path: str, origin: str = "") -> DataFrame:
    def read_and_route_lines() -> DataFrame:
        return track_lines.route_lines(
            track_files.read_track_folders(output.spark, path)
        )

    loaded = (output / "loaded").resume_table(origin, read_and_route_lines, per="table")
    points = track_lines.select_routed_points(loaded)
    write_report(
        output, "loaded_shapes", table_shapes(loaded.drop("fault", "text"), "table")
    )
    write_report(
        output, "loaded_first_rows", preview(points, ["file_id", "labelled", "seq"])
    )
    return points


def _store_point_tables(
    output: Location, tracks: DataFrame, origin: str = ""
) -> DataFrame:
    for name, predicate in (
        ("train_points", "labelled"),
        ("test_points", "NOT labelled"),
    ):
        (output / name).write_table(
            select_table_columns(tracks.filter(predicate), name), origin
        )
    return read_points(output.spark, output.uri)


def _stage_delivery_folders(output: Location, data_dir: str) -> Location:
    """Stage the deliveries as CSV folders in ``output`` if needed, and return their location.

    The staging folder is keyed by the input fingerprint, so stale files are never read.
    """
    staging = (
        output
        / f"deliveries-{fingerprint_tables(output.spark, data_dir, 'track_files')}"
    )
    if not (staging / "manifest").current():
        track_files.stage_deliveries(
            read_table(output.spark, data_dir, "track_files"), staging
        )
    return staging
