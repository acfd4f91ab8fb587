"""Jobs that load prices into the store from fetches, landed files, raw records or batches."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit, when

from wattlake.errors import ArgumentError
from wattlake.functions.names import SERVICE_URL
from wattlake.operators import batches as batch_rules
from wattlake.operators import cleaning, payloads, runs
from wattlake.selection import DateArg, Selection, ZonesArg
from wattlake.session import (
    cached,
    ensure_checkpointed,
    run_concurrently,
    checkpoint_with_sums,
)
from wattlake.sources.inputs import create_default_zones
from wattlake.sources.lake import Lake
from wattlake.sources.store import PriceStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of the rows written and the inputs skipped during a load.

    ``outcomes`` has one row per fetch, file or batch. An hour written by two inputs counts twice
    in ``rows_written``.
    """

    rows_written: int
    problem_count: int
    outcomes: DataFrame

    @classmethod
    def of(cls, outcomes: DataFrame) -> "LoadReport":
        """Checkpoint and aggregate load outcomes with ``rows_written`` and ``message`` columns."""
        has_problem = col("message").isNotNull()
        outcomes, rows_written, problem_count = checkpoint_with_sums(
            outcomes, col("rows_written"), has_problem
        )
        report = cls(rows_written, problem_count, outcomes)
        log.info(
            "wrote %d rows and skipped %d inputs", report.rows_written, problem_count
        )
        return report

    @property
    def problems(self) -> DataFrame:
        """The failed or rejected inputs, each with its ``verdict`` and ``message``."""
        return self.outcomes.where(col("message").isNotNull())


@dataclass(frozen=True)
class IngestPlan:
    """The ``requests`` for accepted runs, and the ``refused`` runs with their rejection reasons."""

    requests: DataFrame
    refused: DataFrame


def plan(
    ingest_runs: DataFrame, known_zones: DataFrame, service_url: str = SERVICE_URL
) -> IngestPlan:
    """Expand ingest runs into fetch requests, rejecting invalid dates and unknown zones."""
    validated_runs = runs.validate_runs(ingest_runs, known_zones)
    rejected_runs = validated_runs.where(col("refusal").isNotNull()).select(
        "run_id", "refusal"
    )
    return IngestPlan(runs.plan_requests(validated_runs, service_url), rejected_runs)


def _record_problems(store: PriceStore, inputs: DataFrame, problems: DataFrame) -> None:
    """Write ``problems`` to ``store.problems``, replacing existing entries for these inputs."""
    with cached(problems):
        store.problems.replace(inputs.select("input"), problems)
        if count := problems.count():
            log.warning("%d problems are listed in %s", count, store.problems.path)


def _load_payloads(
    store: PriceStore, validated_payloads: DataFrame, *id_columns: str
) -> LoadReport:
    """Upsert validated payloads that have an ``input`` name and, if rejected, a ``message``.

    Checkpointing first keeps prices, problems and the report consistent even if the input changes.
    """
    validated_payloads = ensure_checkpointed(validated_payloads)
    problems = payloads.list_rejections(validated_payloads, "input", "message")
    upsert = partial(
        store.upsert_records, payloads.extract_accepted_records(validated_payloads)
    )
    run_concurrently(
        store.spark,
        [upsert, partial(_record_problems, store, validated_payloads, problems)],
    )
    rows_written = payloads.output_record_count().alias("rows_written")
    return LoadReport.of(
        validated_payloads.select(*id_columns, "verdict", rows_written, "message")
    )


def _validate_zones(selection: Selection, known_zones: DataFrame) -> None:
    if unknown_zones := set(selection.zones) - set(selection.known_among(known_zones)):
        raise ArgumentError(
            f"not a known bidding zone: {', '.join(sorted(unknown_zones))}"
        )


def ingest(
    lake: Lake,
    fetches: DataFrame,
    start: DateArg = None,
    end: DateArg = None,
    zones: ZonesArg = None,
    save_bronze: bool = True,
    known_zones: DataFrame | None = None,
) -> LoadReport:
    """Land, clean and upsert fetched responses, optionally filtered by delivery day and zone.

    Requested zones must be in ``known_zones`` (default: the five Norwegian zones). Failed fetches
    and rejected payloads are skipped and listed in the report and in ``store.problems``.
    """
    selection = Selection.parse(zones, start, end)
    if selection.zones:
        _validate_zones(selection, known_zones or create_default_zones(lake.spark))
    lake.initialise()
    # A blank zone list means all zones for read commands, but no zones for ingestion.
    selects_any_zone = zones is None or bool(selection.zones)
    selected_fetches = fetches.where(
        selection.matches_delivery() & lit(selects_any_zone)
    )
    if save_bronze:
        lake.bronze.land(payloads.select_files_to_land(selected_fetches))

    verdict = col("verdict")
    error_reason = when(verdict == "failed", runs.failure_reason()).otherwise(verdict)
    report_columns = {
        "input": format_string("fetch %d", "fetch_id"),
        "message": when(
            payloads.is_rejected(), runs.format_error_message(error_reason)
        ),
    }
    validated_payloads = payloads.validate_fetches(selected_fetches).withColumns(
        report_columns
    )
    return _load_payloads(lake.store, validated_payloads, "fetch_id", "fetched_at")


def resume_ingest(
    lake: Lake, fetches: DataFrame, save_bronze: bool = True
) -> LoadReport:
    """Resume ingestion by loading only the fetches not yet recorded in the ledger.

    Fetches are recorded only after their prices are committed. A failure between the two steps
    causes a retry, which is idempotent: the store keeps each hour's latest fetch in any load order.
    """
    pending_fetches = fetches.join(lake.fetch_ledger.read(), "fetch_id", "left_anti")
    report = ingest(lake, pending_fetches, save_bronze=save_bronze)
    lake.fetch_ledger.merge(report.outcomes)
    return report


def land_bronze(lake: Lake, fetches: DataFrame, ingest_runs: DataFrame) -> None:
    """Write raw responses to the bronze layer for all runs that did not opt out."""
    lake.bronze.land(
        payloads.select_files_to_land(
            payloads.filter_bronze_enabled_fetches(fetches, ingest_runs)
        )
    )


def replay(store: PriceStore, files: DataFrame) -> LoadReport:
    """Clean and upsert landed files from the bronze archive or a folder of JSON files."""
    message = when(payloads.is_rejected(), concat_ws(": ", "file_name", "verdict"))
    report_columns = {"input": col("file_name"), "message": message}
    return _load_payloads(
        store, payloads.validate_files(files).withColumns(report_columns), "file_name"
    )


def load_raw_records(store: PriceStore, raw_records: DataFrame) -> None:
    """Clean raw records and upsert the latest record for each hour."""
    store.upsert_records(cleaning.valid_records(raw_records))


def quarantine_rejects(lake: Lake, raw_records: DataFrame) -> DataFrame:
    """Merge records rejected during cleaning into the quarantine table and return the full table."""
    lake.quarantine.merge(cleaning.find_rejected_records(raw_records))
    return lake.quarantine.read()


def upsert_batches(store: PriceStore, batches: DataFrame) -> LoadReport:
    """Upsert batches in ``batch_id`` order with a single write, skipping rejected batches."""
    batch_rows = batch_rules.normalize_batches(batches)
    validation_results = ensure_checkpointed(batch_rules.validate_batches(batch_rows))
    is_applied = col("verdict") == batch_rules.APPLIED
    rejection_message = format_string("batch %d: %s", "batch_id", "verdict")
    outcome_columns = {
        "rows_written": when(is_applied, col("row_count")).otherwise(0),
        "message": when(~is_applied, rejection_message),
    }
    outcomes = validation_results.withColumns(outcome_columns)
    inputs = outcomes.withColumn("input", format_string("batch %d", "batch_id"))
    problem_columns = {"seq": lit(payloads.WHOLE_PAYLOAD_SEQ), "reason": col("verdict")}
    record_problems = partial(
        _record_problems,
        store,
        inputs,
        inputs.where(~is_applied).withColumns(problem_columns),
    )
    upsert = partial(
        store.upsert_checked,
        batch_rules.compute_net_changes(batch_rows, validation_results),
    )
    run_concurrently(store.spark, [upsert, record_problems])
    return LoadReport.of(outcomes)
