"""The batch pipeline: landed CSV files -> bronze -> silver (+ quarantine) -> gold, with a run log.

One run id is used by every stage of a run. Every stage records its real start and end times in
UTC; a stage that raises logs a ``failed`` row and re-raises, so later stages never run on a
half-built layer. Replaced tables are written as new versions and only become visible once
committed (see :mod:`staylake.sources.warehouse`), so a failed load or build leaves the previous
contents readable, and rerunning after a stop reproduces bronze, silver and gold exactly; the
quarantine and run log only grow.

Each silver parent is written and read back before its children are checked against it, and
the gold tables are reconciled against gold *as stored*.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.config import DEFAULT_RULES, Rules
from staylake.functions.audit import audit_message
from staylake.plans import gold, reconcile
from staylake.plans.entities import BUILD_ORDER, ENTITIES, PARENT_KEY
from staylake.plans.silver import clean, reject
from staylake.schemas import BRONZE, BRONZE_ORDER, GOLD, RECONCILIATION, SILVER
from staylake.sources.audit_tables import Quarantine, RunLog, utc_now
from staylake.sources.checksum import file_checksums, landed_file_checksums
from staylake.sources.landing import entity_folders, entity_of, file_lines, file_records, file_validation, parsed_records
from staylake.sources.warehouse import Warehouse


def run_concurrently(tasks: list) -> list:
    """Run independent Spark actions from a few driver threads and return their results in order.

    Independent table writes then share the cluster instead of queueing: a small table's job no
    longer leaves most executors idle while a large one waits behind it.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class StageFailed(RuntimeError):
    """A pipeline stage failed; it has been logged and later stages must not run."""


LOAD_FILES = "bronze_load_files"


@dataclass
class Pipeline:
    warehouse: Warehouse
    rules: Rules = DEFAULT_RULES
    quarantine: Quarantine = field(init=False)
    run_log: RunLog = field(init=False)

    def __post_init__(self):
        self.quarantine = Quarantine(self.warehouse)
        self.run_log = RunLog(self.warehouse)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    # -- bronze -----------------------------------------------------------------------------
    def landed_files(self, validation: DataFrame, checksums: DataFrame, run_id: str) -> DataFrame:
        """Per landed file: entity, validation figures, status and checksum; stored for the run.
        A file without a header has no figures and fails."""
        files = checksums.join(validation.drop("entity"), "file_name", "left").select(
            "*",
            entity_of(F.col("file_name")).alias("entity"),
            F.lit(run_id).alias("run_id"),
        )
        self.warehouse.replace(files.fillna("fail", ["status"]), "audit", f"landed_files_{_safe(run_id)}")
        return self.warehouse.read("audit", f"landed_files_{_safe(run_id)}")

    def load_entity(self, landing: DataFrame, entity: str, run_id: str) -> bool:
        """Replace one bronze table with the entity's landed files; False (nothing replaced)
        when a file fails validation or the entity has no files. Logs one row per file."""
        own = landing.where(F.col("file_name").startswith(f"{entity}/"))
        return self._load(lambda: own, landed_file_checksums(own), run_id, [entity])

    def _load(
        self, lines: Callable[[], DataFrame], checksums: DataFrame, run_id: str, entities: list[str]
    ) -> bool:
        """Load ``entities`` in order, stopping at the first that fails; logs every attempted file.

        ``lines`` gives the landed lines of some entities, and may give those of others too. Validation
        and checksums of all landed files make one small stored table; the per-entity verdicts (five
        rows) are the only figures brought to the driver.
        """
        landing = lines()
        files = self.landed_files(file_validation(landing), checksums, run_id)
        verdicts = {
            r.entity: (r.n_files, r.n_failed)
            for r in files.groupBy("entity")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("status") != "pass").alias("n_failed"))
            .where(F.col("entity").isin(entities))
            .collect()
        }
        # Entities load in order and the first failure stops the rest; every verdict is known
        # up front, so the entities before the first failure are written concurrently.
        to_load, failed_entity, missing = [], None, None
        for entity in entities:
            n_files, n_failed = verdicts.get(entity, (0, 0))
            if n_files == 0:
                missing = entity
                break
            if n_failed:
                failed_entity = entity
                break
            to_load.append(entity)

        def write(entity: str):
            started = utc_now()
            rows = parsed_records(landing, entity).select(*BRONZE[entity].fieldNames())
            self.warehouse.replace(rows, "bronze", entity)
            return (entity, started, utc_now(), True)

        spans = run_concurrently([lambda e=e: write(e) for e in to_load]) if to_load else []
        if failed_entity is not None:
            spans.append((failed_entity, utc_now(), utc_now(), False))
        if missing is not None:
            self.run_log.log(run_id, "load_bronze", missing, "failed", utc_now(), message=f"no landed files for {missing}")
        ok_all = failed_entity is None and missing is None
        if spans:
            self._log_files(files, run_id, spans)
        return ok_all

    def _log_files(self, files: DataFrame, run_id: str, spans: list[tuple]) -> None:
        """One log row per attempted file, written in one append to each audit table."""
        span = self.spark.createDataFrame(
            [(e, s, t, ok) for e, s, t, ok in spans], "entity string, started_at timestamp, ended_at timestamp, ok boolean"
        )
        ok = F.col("ok")
        message = F.when(
            ok, F.format_string("%d rows -> bronze.%s (%s)", F.col("records"), F.col("entity"), F.col("file_name"))
        ).otherwise(
            F.when(F.col("records").isNull(), F.format_string("no header line in %s", F.col("file_name")))
            .when(
                F.col("status") == "pass",
                F.format_string("not loaded: another %s file failed (%s)", F.col("entity"), F.col("file_name")),
            ).otherwise(
                F.format_string(
                    "invalid file %s: long_records=%d unknown_columns=%d bad_values=%d",
                    F.col("file_name"), F.col("long_records"), F.col("unknown_columns"), F.col("bad_values"),
                )
            )
        )
        # At most five span rows: a broadcast of a frame whose size is fixed by the entity list.
        per_file = files.join(F.broadcast(span), "entity").select(
            F.lit(run_id).alias("run_id"),
            F.lit("load_bronze").alias("step"),
            F.col("entity").alias("dataset"),
            "started_at",
            "ended_at",
            F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
            F.when(ok, F.col("records")).cast("bigint").alias("row_count"),
            "checksum",
            "size_bytes",
            F.substring(message, 1, 1000).alias("message"),
            F.col("file_name"),
        )
        self.warehouse.replace(per_file, "audit", f"{LOAD_FILES}_{_safe(run_id)}")
        stored = self.warehouse.read("audit", f"{LOAD_FILES}_{_safe(run_id)}")
        self.run_log.append_frame(stored)

    def load_bronze(self, landing: DataFrame, run_id: str) -> DataFrame:
        """Load the five bronze tables in order, stopping at the first entity that fails.

        Returns one row per attempted file: dataset, file_name, status, row_count, checksum. An entity
        that fails has its files returned as ``failed``; the run log then says that the stage failed.
        """
        self._load_all(lambda: landing, landed_file_checksums(landing), run_id)
        return self.load_results(run_id).drop("size_bytes")

    def load_csv_folder(self, landing_root: str, run_id: str) -> DataFrame:
        """:meth:`load_bronze` from real files ``<landing_root>/<entity>/<file>``, with their size_bytes.

        Checksums are those of the files' true bytes. A file without a header line fails its entity.
        """
        folders = entity_folders(self.spark, landing_root)
        self._load_all(lambda: file_records(file_lines(self.spark.read, folders)), file_checksums(self.spark, folders), run_id)
        return self.load_results(run_id)

    def _load_all(self, lines: Callable[[], DataFrame], checksums: DataFrame, run_id: str) -> bool:
        """Load all five tables and log the stage; whether every entity loaded."""
        started = utc_now()
        try:
            loaded = self._load(lines, checksums, run_id, list(BRONZE_ORDER))
        except Exception as exc:
            self.run_log.log(run_id, "load_bronze", "all_bronze_tables", "failed", started, message=str(exc))
            raise
        status, message = ("success", "bronze load finished") if loaded else ("failed", "see the file rows of this run")
        self.run_log.log(run_id, "load_bronze", "all_bronze_tables", status, started, message=message)
        return loaded

    def load_results(self, run_id: str) -> DataFrame:
        """The per-file load rows of one run."""
        schema = "dataset string, file_name string, status string, row_count bigint, checksum string, size_bytes bigint"
        if not self.warehouse.has("audit", f"{LOAD_FILES}_{_safe(run_id)}"):  # nothing had landed for the first entity
            return self.spark.createDataFrame([], schema)
        stored = self.warehouse.read("audit", f"{LOAD_FILES}_{_safe(run_id)}")
        return stored.select("dataset", "file_name", "status", "row_count", "checksum", "size_bytes")

    def bronze(self) -> dict[str, DataFrame]:
        return {t: self.warehouse.read("bronze", t, BRONZE[t]) for t in BRONZE_ORDER}

    # -- silver -----------------------------------------------------------------------------
    def build_silver(self, run_id: str, bronze: dict[str, DataFrame] | None = None) -> DataFrame:
        """Replace the five silver tables (parents first), append this run's quarantine rows and
        log the counts. Returns the six labelled counts.

        Each silver write counts its own rows through an observation, and the quarantine rows of
        all five entities go out in one write, so the stage runs one job per table plus one for
        the quarantine, with no extra counting pass.
        """
        started = utc_now()
        try:
            bronze = bronze or self.bronze()
            stored: dict[str, DataFrame] = {}
            counted: dict[str, int] = {}

            def build(name: str) -> None:
                entity = ENTITIES[name]
                parent_keys = None
                if entity.parent is not None:
                    parent_keys = stored[entity.parent].select(PARENT_KEY[entity.parent])
                obs = Observation(f"silver_{name}_{uuid.uuid4().hex[:8]}")
                table = clean(bronze[entity.raw], entity, parent_keys, self.rules).observe(obs, F.count(F.lit(1)).alias("rows"))
                self.warehouse.replace(table, "silver", name)
                counted[name] = int(obs.get["rows"])
                stored[name] = self.warehouse.read("silver", name, SILVER[name])

            def quarantine() -> int:
                rejects = None
                for name in BUILD_ORDER:
                    entity = ENTITIES[name]
                    parent = entity.parent
                    parent_keys = None if parent is None else stored[parent].select(PARENT_KEY[parent])
                    r = reject(bronze[entity.raw], entity, run_id, parent_keys, self.rules)
                    rejects = r if rejects is None else rejects.unionByName(r)
                load_id = F.regexp_replace(F.col("source_table"), r"^bronze\.", "")
                return self.quarantine.append(rejects, run_id, load_id)

            # Parents first; work that depends only on written parents runs together. Rejects
            # need only the stored hotels and bookings, so they are written beside payments.
            build("hotels")
            run_concurrently([lambda n=n: build(n) for n in ("room_types", "bookings", "room_inventory")])
            _, rejected = run_concurrently([lambda: build("payments"), quarantine])
            counts = [(name, counted[name]) for name in BUILD_ORDER]
            counts.append(("rejected_rows_this_run", rejected))
        except Exception as exc:
            self.run_log.log(run_id, "build_silver", "silver_layer", "failed", started, message=str(exc))
            raise
        self.run_log.log(run_id, "build_silver", "silver_layer", "success", started, message=audit_message(counts))
        return self.spark.createDataFrame(counts, "t string, c bigint")

    def silver(self) -> dict[str, DataFrame]:
        return {n: self.warehouse.read("silver", n, SILVER[n]) for n in BUILD_ORDER}

    # -- gold -------------------------------------------------------------------------------
    def build_gold(self, run_id: str) -> DataFrame:
        """Replace the three gold tables, reconcile them as stored, save the report, log."""
        started = utc_now()
        wh = self.warehouse
        try:
            bookings = wh.read("silver", "bookings", SILVER["bookings"])
            inventory = wh.read("silver", "room_inventory", SILVER["room_inventory"])
            run_concurrently(
                [
                    lambda: wh.replace(gold.monthly_revenue(bookings), "gold", "monthly_revenue"),
                    lambda: wh.replace(gold.monthly_occupancy(inventory), "gold", "monthly_occupancy"),
                ]
            )
            revenue = wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"])
            occupancy = wh.read("gold", "monthly_occupancy", GOLD["monthly_occupancy"])
            run_concurrently(
                [
                    lambda: wh.replace(gold.monthly_dashboard(revenue, occupancy), "gold", "monthly_dashboard"),
                    lambda: wh.replace(reconcile.reconciliation_report(bookings, revenue), "gold", "reconciliation_report"),
                ]
            )
            report = wh.read("gold", "reconciliation_report", RECONCILIATION)
            summary = "; ".join(f"{r.check_name} diff={r.diff}" for r in report.collect())
        except Exception as exc:
            self.run_log.log(run_id, "build_gold", "gold_layer", "failed", started, message=str(exc))
            raise
        self.run_log.log(run_id, "build_gold", "gold_layer", "success", started, message=summary)
        return report

    def dashboard(self) -> DataFrame:
        return self.warehouse.read("gold", "monthly_dashboard", GOLD["monthly_dashboard"])

    def run_all(self, landing: DataFrame, run_id: str) -> DataFrame:
        """landed files -> bronze -> silver -> gold under one run id; returns the dashboard.

        Raises :class:`StageFailed` when an entity doesn't load, before silver is touched.
        """
        if not self._load_all(lambda: landing, landed_file_checksums(landing), run_id):
            raise StageFailed("bronze load failed; see the file rows of this run")
        self.build_silver(run_id)
        self.build_gold(run_id)
        return self.dashboard()

    def remove_old_versions(self) -> DataFrame:
        """Free the storage of versions that this run replaced, in all bronze, silver and gold tables.

        One row per table: layer, table_name, row_count, bytes_before, bytes_after. The quarantine and the
        run log are never touched.
        """
        wh = self.warehouse
        tables = [("bronze", t) for t in BRONZE_ORDER] + [("silver", t) for t in BUILD_ORDER] + [("gold", t) for t in GOLD]

        def clear(layer: str, table: str) -> tuple:
            before = wh.stored_bytes(layer, table)
            wh.remove_old_versions(layer, table)
            rows = wh.read(layer, table).count() if wh.has(layer, table) else 0
            return layer, table, rows, before, wh.stored_bytes(layer, table)

        rows = [clear(*t) for t in tables]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, bytes_before bigint, bytes_after bigint")

    # -- gold maintenance -------------------------------------------------------------------
    def rebuild_gold_month(self, month: dt.date) -> DataFrame:
        """Recompute one month of the three gold tables from current silver; other months keep
        their stored rows. Silver reads are filtered to the month, so the scan skips the rest."""
        wh = self.warehouse
        first = month.replace(day=1)
        nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        last = nxt - dt.timedelta(days=1)
        m = F.lit(first)
        bookings = wh.read("silver", "bookings", SILVER["bookings"]).where(
            F.col("checkin_date").between(F.lit(first), F.lit(last))
        )
        inventory = wh.read("silver", "room_inventory", SILVER["room_inventory"]).where(
            F.col("date").between(F.lit(first), F.lit(last))
        )
        tables = {}
        for name, fresh in (
            ("monthly_revenue", gold.monthly_revenue(bookings)),
            ("monthly_occupancy", gold.monthly_occupancy(inventory)),
        ):
            stored = wh.read("gold", name, GOLD[name])
            wh.replace(stored.where(F.col("month") != m).unionByName(fresh), "gold", name)
            tables[name] = wh.read("gold", name, GOLD[name])
        month_dash = gold.monthly_dashboard(
            tables["monthly_revenue"].where(F.col("month") == m), tables["monthly_occupancy"].where(F.col("month") == m)
        )
        stored = wh.read("gold", "monthly_dashboard", GOLD["monthly_dashboard"])
        wh.replace(stored.where(F.col("month") != m).unionByName(month_dash), "gold", "monthly_dashboard")
        return self.dashboard().where(F.col("month") == m)

    def export_dashboard(self, path: str) -> DataFrame:
        """Write the stored dashboard as one CSV file with a header, months ascending.

        The dashboard holds one row per month of the reporting period, so a single writer task
        is bounded by the calendar, not by data volume. NULLs are written as empty fields.
        """
        dash = self.dashboard()
        (
            dash.repartition(1)
            .sortWithinPartitions("month")
            .write.mode("errorifexists")
            .option("header", True)
            .option("nullValue", "")
            .csv(path)
        )
        back = self.spark.read.schema(GOLD["monthly_dashboard"]).option("header", True).csv(path)
        return gold.sort_by_month(back)


def _safe(run_id: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in run_id)

