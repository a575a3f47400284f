"""Ingest a file share, the lot database and the settings files into the input tables.

Each landing is written to a new data directory, so jobs that are reading a previous landing are
not affected.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fabgauge.execution import materialize, create_empty_df
from fabgauge.filesystem import Folder
from fabgauge.operators.catalog import (
    LOCK_FILE_GLOB,
    FileSearch,
    FolderRules,
    find_files,
    filter_by_files,
    filter_scan_by_files,
    search_catalog,
)
from fabgauge.operators.sheets import read_by_header
from fabgauge.plans.drops.facet import FACET_WORKBOOKS
from fabgauge.plans.drops.scribe import CHECK_FILES
from fabgauge.plans.particles.exports import DATA_COLUMNS, resolve_data_sheets
from fabgauge.plans.particles.readings import COUNTER_FILES, COUNTER_HEADERS
from fabgauge.plans.web.bibliography import CITATION_LISTS
from fabgauge.session import qualify_path
from fabgauge.sources.files import read_listed_files
from fabgauge.sources.lots import LotDatabase, scan_lots
from fabgauge.sources.tables import SCHEMAS, read_table, read_tables, get_table_path
from fabgauge.sources.walk import list_files
from fabgauge.sources.workbooks import NO_DECODER, scan_workbooks

logger = logging.getLogger(__name__)

WORKBOOK_SEARCHES = [
    FileSearch(f"*.{suffix}", skip=[LOCK_FILE_GLOB])
    for suffix in ("xls", "xlsx", "xlsm")
]
FILE_DROP_SEARCHES = [FACET_WORKBOOKS, CHECK_FILES, CITATION_LISTS]
SETTINGS_TABLES = ("job_specs", "match_rules", "job_cursors")
FILE_VERSION_KEY = ["file_id", "mtime", "size_bytes"]


def _write_landing_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    df.write.parquet(get_table_path(data_dir, table_name))
    return read_table(df.sparkSession, data_dir, table_name)


def _decode_workbooks(workbooks: DataFrame, share: str) -> DataFrame:
    return scan_workbooks(read_listed_files(workbooks, share)).fillna(
        {"sheet_name": ""}
    )


def _decode_changed_workbooks(
    workbooks: DataFrame, share: str, previous_dir: str
) -> DataFrame:
    """Return the cells of all workbooks, reusing file versions the previous landing decoded."""
    previous_files, previous_cells = read_tables(
        workbooks.sparkSession, previous_dir, "share_files", "sheet_cells"
    )
    decoded_files = previous_files.join(
        previous_cells.filter("row_no = 0"), "file_id", "left_anti"
    )
    unchanged = materialize(
        workbooks.join(decoded_files, FILE_VERSION_KEY, "left_semi")
    )
    changed = workbooks.join(unchanged, "file_id", "left_anti")
    return filter_scan_by_files(previous_cells, unchanged).union(
        _decode_workbooks(changed, share)
    )


def land_share(
    spark: SparkSession,
    share: str,
    data_dir: str,
    previous_dir: str | None = None,
    rules: FolderRules = FolderRules(),
) -> int:
    """Write `share_files`, `sheet_cells`, `file_drops` and `particle_readings` for a share.

    Workbooks that are unchanged since the landing in `previous_dir` are not reopened, unless they
    failed to decode then. A failed workbook is stored as a single error cell, at position 0 on an
    unnamed sheet. Folders excluded by `rules` are not traversed.
    Returns the number of workbooks for which no decoder was available.
    """
    files = _write_landing_table(
        list_files(spark, share, rules=rules), data_dir, "share_files"
    )
    _write_landing_table(
        read_listed_files(search_catalog(files, FILE_DROP_SEARCHES), share),
        data_dir,
        "file_drops",
    )

    workbooks = search_catalog(files, WORKBOOK_SEARCHES)
    cells = (
        _decode_changed_workbooks(workbooks, share, previous_dir)
        if previous_dir
        else _decode_workbooks(workbooks, share)
    )
    # Every job filters on one sheet name, so sorting by it enables row group pruning.
    cells = _write_landing_table(
        cells.sortWithinPartitions("sheet_name", "file_id"), data_dir, "sheet_cells"
    )

    counter_cells = filter_by_files(cells, find_files(files, COUNTER_FILES))
    readings = read_by_header(
        counter_cells, resolve_data_sheets(counter_cells), DATA_COLUMNS, COUNTER_HEADERS
    )
    _write_landing_table(readings.drop("sheet_name"), data_dir, "particle_readings")

    no_decoder_count = cells.filter(
        (col("row_no") == 0) & (col("cell_kind") == NO_DECODER)
    ).count()
    if no_decoder_count:
        logger.error(
            "%d binary workbooks were not read; install xlrd on the executors",
            no_decoder_count,
        )
    return no_decoder_count


def land_lots(spark: SparkSession, source: str | LotDatabase, data_dir: str) -> None:
    """Write `lots` from a Parquet path or a database, so that all jobs read the same snapshot."""
    _write_landing_table(scan_lots(spark, source), data_dir, "lots")


def land_settings(spark: SparkSession, settings_dir: str, data_dir: str) -> None:
    """Write each of `SETTINGS_TABLES` from its JSON array file, or empty if the file is missing."""
    file_names = Folder(qualify_path(spark, settings_dir)).names()
    if not file_names:
        raise FileNotFoundError(f"there are no settings in {settings_dir}")
    for name in SETTINGS_TABLES:
        df = create_empty_df(spark, SCHEMAS[name])
        if f"{name}.json" in file_names:
            reader = spark.read.schema(SCHEMAS[name]).options(
                multiLine=True, mode="FAILFAST"
            )
            df = reader.json(f"{settings_dir}/{name}.json")
        _write_landing_table(df, data_dir, name)
