"""Full warehouse build from an extract: bronze, then silver, then gold."""

from collections.abc import Callable
from datetime import date

from tallyhouse import rules
from tallyhouse.plans import audit, bronze, gold, ingest, silver
from tallyhouse.plans.star import StoredStarSchema
from tallyhouse.sources.warehouse import Warehouse


def build_warehouse(
    warehouse: Warehouse,
    extract_root: str,
    as_of: date = rules.SNAPSHOT_DATE,
    *,
    resume: bool = False,
) -> bronze.LayerLoad:
    """Load and audit all layers in order, each from the previous layer's stored tables.

    If the bronze load fails, silver and gold are unchanged and the result holds the error. Every
    table is fully overwritten, so rerunning after an interruption creates no duplicates.
    """
    bronze_load = bronze.load_layer(warehouse, extract_root, resume=resume)
    if bronze_load.error is None:
        rebuild_from_bronze(warehouse, as_of)
    return bronze_load


def rebuild_from_bronze(
    warehouse: Warehouse, as_of: date = rules.SNAPSHOT_DATE
) -> None:
    """Rebuild silver and gold from the stored bronze tables."""
    star = StoredStarSchema(warehouse)

    def load_silver() -> tuple[int, int]:
        load_stats = silver.load_layer(warehouse, star.raw, as_of)
        return load_stats.selectExpr(
            "sum(rows_written)", "sum(rows_without_key)"
        ).first()

    _run_audited_load(warehouse, "silver", load_silver)
    _run_audited_load(
        warehouse, "gold", lambda: (gold.load_layer(warehouse, star.silver), 0)
    )


def _run_audited_load(
    warehouse: Warehouse, layer: str, load: Callable[[], tuple[int, int]]
) -> None:
    """Run ``load``, which returns loaded and rejected row counts, and record its outcome."""
    run = audit.LoadRun(warehouse, layer)
    step = audit.Step(1, status="loaded")
    run.store()
    try:
        step.rows_loaded, step.rows_rejected = load()
    except (*ingest.LOAD_ERRORS, gold.IntegrityError) as error:
        step.status, step.error = "failed", error
    run.note(step)
    run.store()
    if step.error:
        raise step.error
