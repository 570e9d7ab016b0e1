"""Sequential bronze maintenance runs, with an audit log of each table's resulting storage state.

Unlike :func:`tallyhouse.plans.bronze.load_layer`, which reads concurrently for speed, these runs
process one table at a time so that each logged duration reflects only that table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import functions as F

from tallyhouse.plans import audit, bronze, ingest
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources.feeds import FEEDS, Feed
from tallyhouse.sources.warehouse import Warehouse

_SCHEMA = """
    run_no int, step int, table_name string, status string, rows_after bigint, data_remains boolean,
    started_at timestamp_ntz, ended_at timestamp_ntz, duration_s bigint,
    error_condition string, error_state string, error_message string"""


class AuditedBronzeLayer:
    """Bronze tables with an audit ``log`` that persists after they are dropped. Times are UTC."""

    def __init__(self, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS):
        self._warehouse, self._feeds = warehouse, feeds
        self.log = warehouse.table("audit", "bronze_runs")

    def load(self, extract_root: str) -> None:
        """Truncate and reload each table in order.

        An error is logged rather than raised, and the remaining tables are skipped.
        """

        def reload_table(feed: Feed, step: audit.Step) -> None:
            ingest.get_bronze_table(self._warehouse, feed).truncate(feed.schema)
            bronze.replace_table(
                ingest.stage_feed(self._warehouse, feed, extract_root), step
            )

        self._run(reload_table)

    def drop(self) -> None:
        """Drop every table and delete its data."""

        def drop_table(feed: Feed, step: audit.Step) -> None:
            ingest.get_bronze_table(self._warehouse, feed).drop()
            step.status = "dropped"

        self._run(drop_table)

    def _run(self, operation: Callable[[Feed, audit.Step], None]) -> None:
        spark, steps = self._warehouse.spark, []
        for step_no, feed in enumerate(self._feeds, start=1):
            step = audit.Step(step_no, feed.system, feed.table, status="skipped")
            if not any(previous_step.error for previous_step in steps):
                operation(feed, step)
                step.ended_at = audit.now()
            steps.append(step)

        run_no = 1 + (
            self.log.read().agg(F.max("run_no")).first()[0] if self.log.exists() else 0
        )
        log_rows = run_concurrently(
            spark, [partial(self._entry, run_no, step) for step in steps]
        )
        self.log.append(create_small_dataframe(spark, log_rows, _SCHEMA))

    def _entry(self, run_no: int, step: audit.Step) -> tuple:
        table = self._warehouse.table("bronze", step.table_name)
        storage_state = (
            table.read().count() if table.exists() else 0,
            table.holds_data(),
        )
        timing = (None, None, None)
        if step.ended_at:
            duration_s = int(step.ended_at.timestamp()) - int(
                step.started_at.timestamp()
            )
            timing = (
                step.started_at.replace(tzinfo=None),
                step.ended_at.replace(tzinfo=None),
                duration_s,
            )
        error_details = (
            audit.describe_error(step.error) if step.error else (None, None, None)
        )
        return (
            run_no,
            step.number,
            step.table_name,
            step.status,
            *storage_state,
            *timing,
            *error_details,
        )
