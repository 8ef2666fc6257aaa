"""Load landed files as they arrive, and split incoming trips into valid and quarantined records."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.cluster import union_all
from flagfall.functions.months import LANDING_PREFIX
from flagfall.incremental.split import StoredSplit
from flagfall.operators.staging import stage_trips
from flagfall.sources.filesystem import escape_glob
from flagfall.sources.landing import REVISIONS, LandingZone
from flagfall.sources.raw_table import RawTable
from flagfall.streaming.runner import start_stream, start_writer, watch_files

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)


def start_file_load(
    landing: LandingZone,
    raw_table: RawTable,
    now: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Watch the landing zone and append each new file to the raw table exactly once.

    A Parquet stream has a fixed schema and cannot handle schema drift, so this stream reads only file paths.
    Any new file triggers a batch load of all complete files missing from the load history. That includes
    months whose first copy was interrupted and whose retry landed in the revisions directory.
    The load history makes replays idempotent and allows batch loads to alternate with this stream.
    """
    path_streams = []
    for directory in (LANDING_PREFIX, REVISIONS):
        landing.files.make_folder(directory)
        reader = watch_files(landing.spark).format("binaryFile").schema(_LISTING_SCHEMA)
        path_streams.append(
            reader.load(escape_glob(landing.files.url(directory))).select("path")
        )

    def load_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        raw_table.load_new_files(landing, now())

    return start_stream(union_all(path_streams), load_batch, raw_table.root, every)


def start_validity_split(
    raw_stream: DataFrame, split: StoredSplit, run_date: date, every: str | None = None
) -> StreamingQuery:
    """Stage incoming trips and append them to the valid or quarantine output exactly once, in a single write."""
    return start_writer(
        split.appender(stage_trips(raw_stream), run_date), split.root, every
    )
