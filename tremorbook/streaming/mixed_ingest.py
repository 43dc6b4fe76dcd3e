"""Apply feed frames and direct statements to one table in a single chronological order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from tremorbook.functions import times
from tremorbook.jobs.table_capture import Capture
from tremorbook.jobs.table_editor import TableEditor
from tremorbook.operators import feed
from tremorbook.operators.ordering import RunningAggregate, LogOrder, running_sum
from tremorbook.schemas import FRAME_SCHEMA, STATEMENT_SCHEMA
from tremorbook.sources.commits import CommitLog
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.workspace import materialise
from tremorbook.streaming.ingest import AUDIT, DEAD_LETTER
from tremorbook.streaming.job import StreamJob

FEED, EDIT = "feed", "edit"


def _assign_monotonic_timestamps(
    log_df: DataFrame, writer: str, order_col: str, timestamp_col: str
) -> DataFrame:
    """Set ``turn`` to the log's running maximum timestamp, since its clock may move backwards."""
    timestamps_df = log_df.selectExpr(
        f"{order_col} AS write_id", f"{times.epoch_micros(timestamp_col)} AS clock"
    )
    running_max = {"turn": RunningAggregate("clock", F.max, greatest)}
    monotonic_df = LogOrder.of(timestamps_df, "write_id").scan(
        timestamps_df, [], running=running_max
    )
    return monotonic_df.selectExpr(f"'{writer}' AS writer", "write_id", "turn")


def compute_write_order(frames: DataFrame, statements: DataFrame) -> DataFrame:
    """Assign a global ``position`` to each (``writer``, ``write_id``) pair.

    Writes are ordered by monotonic timestamp, then frames before statements, then by ID.
    """
    combined_df = _assign_monotonic_timestamps(
        frames, FEED, "seq", "received_at"
    ).union(_assign_monotonic_timestamps(statements, EDIT, "edit_id", "issued_at"))
    sort_keys_df = materialise(
        combined_df.withColumn("is_edit", col("writer") == EDIT), "turns"
    )
    log_order = LogOrder.of(sort_keys_df, "turn", "is_edit", "write_id")
    positions_df = log_order.scan(
        sort_keys_df, [], running={"position": running_sum("1")}
    )
    return materialise(
        positions_df.select("position", "writer", "write_id"), "write-order"
    )


def build_mixed_log(
    frames: DataFrame, statements: DataFrame, write_order_df: DataFrame
) -> DataFrame:
    """Union frames and statements into one log, with ``position`` from ``compute_write_order``."""
    writes_df = frames.selectExpr(
        f"'{FEED}' AS writer", "seq AS write_id", "*"
    ).unionByName(
        statements.selectExpr(f"'{EDIT}' AS writer", "edit_id AS write_id", "*"),
        allowMissingColumns=True,
    )
    return writes_df.join(write_order_df, ["writer", "write_id"])


class MixedIngest(StreamJob):
    """Applies the output of ``build_mixed_log`` to a table, so each write sees all earlier ones.

    Each frame is applied as an upsert or a delete. Failed frames go to ``dead_letters``, and
    rejected statements go to ``<job_dir>/rejected`` with their original ID as ``write_id``. Other
    editors may write to the table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        table: KeyedTable,
        capture: Capture | None = None,
    ):
        super().__init__(spark, job_dir)
        self.table = table
        self.audit = CommitLog(spark, f"{self.home}/audit", AUDIT)
        self.dead_letters = CommitLog(spark, f"{self.home}/dead_letters", DEAD_LETTER)
        self._editor = TableEditor(table, self.home, capture)

    def prepare(self) -> None:
        self.table.create()

    def store(self, batch_df: DataFrame, label: str) -> None:
        frames = batch_df.filter(col("writer") == FEED)
        commit = self.audit.append(
            feed.audit_frames(frames.select(*FRAME_SCHEMA.names)), label
        )
        audit_df = self.audit.read([commit.number])
        self.dead_letters.append(feed.select_dead_letters(audit_df), label)
        positions_df = frames.select("seq", "position", "write_id")
        events_df = (
            feed.select_events(audit_df)
            .join(positions_df, "seq")
            .withColumns(
                {
                    "issued_at": col("received_at"),
                    "verb": expr("IF(is_delete, 'delete', 'upsert')"),
                }
            )
        )
        columns = ["position AS edit_id", "write_id", *STATEMENT_SCHEMA.names[1:]]
        edits_df = batch_df.filter(col("writer") == EDIT).selectExpr(*columns)
        statements = materialise(
            events_df.selectExpr(*columns).union(edits_df), "statements"
        )
        self._editor.run(statements, label=label)
