"""Bronze writer: batches become visible only when complete and are immutable once committed.

All batches are written to a staging directory and then renamed. Renaming a million of them from
the driver takes hours, so both steps run on the executors whenever possible.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    split,
    struct,
    to_json,
)

from farelake.errors import InvalidBatchPathError
from farelake.functions.batch_names import BATCH_SUFFIX, matches_batch_id_format
from farelake.schemas import BOOLEAN, STRING, TRIP_FIELDS, struct_of
from farelake.session import create_df_from_rows, materialize, settings
from farelake.sources import pieces
from farelake.sources.store import PARALLEL_REQUESTS, Store
from farelake.sources.tables import Table
from farelake.sources.task_files import is_arrow_accessible

log = logging.getLogger(__name__)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_LANDING_RESULT_SCHEMA = struct_of(path=STRING, landed=BOOLEAN)
_BATCHES_PER_PAGE = 10_000


def land_bronze(events: DataFrame, folder: str) -> DataFrame:
    """Write events as JSON Lines to `<folder>/<batch_id>.jsonl` using `land_lines`.

    Events with a malformed batch ID are dropped.
    """
    lines_df = events.filter(matches_batch_id_format(col("batch_id"))).select(
        concat("batch_id", lit(BATCH_SUFFIX)).alias("path"),
        to_json(struct(*TRIP_FIELDS), _JSON_OPTIONS).alias("raw_line"),
    )
    return land_lines(lines_df, folder)


def land_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write each `raw_line` to its relative `path`, as a single file or a directory of part files.

    Returns one row per `path`, with `landed` set if this call committed it. Batches that were
    already committed are left unchanged.
    """
    path = col("path")
    has_path_traversal = path.contains("..") & array_contains(split(path, "/"), "..")
    if invalid_path := lines_df.filter(has_path_traversal).agg(F.min(path)).first()[0]:
        raise InvalidBatchPathError(f"{invalid_path} would lie outside {folder}")

    store = Store(lines_df.sparkSession, folder)
    folder = store.qualify(folder)
    # Rebalancing keeps a small batch in one task and splits a large one across many.
    by_batch = lines_df.select("path", "raw_line").hint("rebalance", "path")
    aqe_settings = settings(
        lines_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
    )
    with aqe_settings, store.work_folder(folder) as staging_dir:
        land_batches = (
            _land_from_tasks
            if is_arrow_accessible(staging_dir)
            else _land_through_hadoop
        )
        return land_batches(by_batch, staging_dir, folder)


def _land_from_tasks(by_batch: DataFrame, work: str, folder: str) -> DataFrame:
    text_col = concat("raw_line", lit("\n")).alias("text")
    text_df = by_batch.sortWithinPartitions("path").select("path", text_col)
    # Only part files from successful tasks appear in this result, so only those are committed.
    staged_df = materialize(
        text_df.mapInArrow(partial(pieces.write, work), "path string, piece string")
    )
    return materialize(
        _group_part_files_by_batch(staged_df).mapInArrow(
            partial(pieces.publish, folder), _LANDING_RESULT_SCHEMA
        )
    )


def _land_through_hadoop(by_batch: DataFrame, work: str, folder: str) -> DataFrame:
    """Stage part files on executors, then rename them concurrently on the driver, page by page."""
    log.warning("Arrow cannot reach %s, so tasks cannot rename its batches", folder)
    spark = by_batch.sparkSession
    staging_table = Table(
        spark, f"{work}/pieces", struct_of(raw_line=STRING, batch=STRING), ("batch",)
    )
    by_batch.toDF("batch", "raw_line").write.partitionBy("batch").text(
        staging_table.path
    )
    staged_df = staging_table.files().selectExpr("batch AS path", "path AS piece")
    batches = _group_part_files_by_batch(staged_df).toLocalIterator()

    results_table = Table(spark, f"{work}/outcomes", _LANDING_RESULT_SCHEMA)
    publish = partial(pieces.publish_batch, Store(spark, folder))
    with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
        while page := list(islice(batches, _BATCHES_PER_PAGE)):
            paths, part_files = zip(*page, strict=True)
            landed_flags = pool.map(
                publish, part_files, [f"{folder}/{path}" for path in paths]
            )
            results_table.append(
                create_df_from_rows(
                    spark, zip(paths, landed_flags, strict=True), _LANDING_RESULT_SCHEMA
                )
            )
    return materialize(results_table.read())


def _group_part_files_by_batch(staged_df: DataFrame) -> DataFrame:
    """Collect each batch's part files into a sorted list. A batch has at most one per task."""
    return staged_df.groupBy("path").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
