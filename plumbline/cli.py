"""The command line: one command per job.

The exit status is 0 if the run succeeded, 1 if it finished but is marked failed, and 2 if it could not start.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import catalogue, queries
from plumbline.operators.align import WINDOW_YEARS, align
from plumbline.operators.harmonise import harmonise, get_latest_staged_rows
from plumbline.plans import (
    audit,
    backfill,
    ingest,
    lineage,
    load,
    raw_copies,
    refresh,
    report,
    transform,
    upkeep,
)
from plumbline.plans.outcome import Outcome
from plumbline.runtime import build_session
from plumbline.schemas import CATALOGUE_TABLES, PUBLISHERS
from plumbline.sources import publishers, snapshots
from plumbline.sources.inputs import Inputs
from plumbline.sources.landing import LandedSnapshots
from plumbline.sources.raw_folder import FolderSnapshots
from plumbline.sources.warehouse import MissingInputError, Warehouse
from plumbline.streaming import facts, feeds, raw

logger = logging.getLogger(__name__)

STREAMS = (
    "flat-rows",
    "fetch-health",
    "pages",
    "new-values",
    "facts",
    "quality",
    "gaps",
)


class Commands:
    """The commands, and where each finds its input.

    A stage reads what the stage before it left in the warehouse. With `--archived` it reads the matching
    table of the `--inputs` folder instead. The catalogue comes from that folder too, and the commands that
    fetch or build facts keep a copy in the warehouse. Without the option that copy is used, or else the starter
    catalogue.
    """

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.warehouse = Warehouse(spark, options.warehouse)

    def ingest(self) -> Outcome:
        """Fetch the catalogue from the publishers and land it as a dated raw snapshot."""
        self._keep_catalogue()
        if self.options.audit:
            return audit.ingest_and_audit(
                self._responses(PUBLISHERS), *self._rules(), self.warehouse
            )
        sources = PUBLISHERS if self.options.source == "both" else [self.options.source]
        return ingest.ingest(
            self._responses(sources),
            self._catalogue("indicators"),
            self.warehouse,
            sources,
        )

    def load(self) -> Outcome:
        """Replace both staging tables from the newest raw snapshot."""
        if self.options.raw_folder:
            return load.load_folder(self.options.raw_folder, self.warehouse)
        return load.load(self._snapshots(), self.warehouse)

    def transform(self) -> Outcome:
        """Harmonise the staging tables into facts, check them, and publish them if they pass."""
        self._keep_catalogue()
        return transform.build_facts(*self._staged(), *self._rules(), self.warehouse)

    def check(self) -> Outcome:
        """Run the quality checks on the fact table."""
        return transform.run_quality_gate(
            self._facts(), self._catalogue("indicators"), self.warehouse
        )

    def report(self) -> Outcome:
        """Compare both publishers for every series pair."""
        pairs = self._catalogue("series_pairs")
        return report.report(
            self._facts(), pairs, self.warehouse, self.options.window_years
        )

    def match(self) -> Outcome:
        """Pair each survey with the estimates of chosen numbers of years earlier."""
        matches = align(self._facts(), self._catalogue("series_pairs")).shifted(
            *self.options.shift_years
        )
        return Outcome(self.warehouse.table("shifted_pairs").replace(matches))

    def export(self) -> Outcome:
        """Write the newest raw snapshot as a sorted CSV extract."""
        return raw_copies.export(
            self._snapshots(latest_only=True),
            self.warehouse,
            self.options.byte_order_mark,
        )

    def audit(self) -> Outcome:
        """Report on the raw snapshots: freshness, new fields, values lost in typing, and a sample of rows."""
        return audit.audit(self._snapshots(), *self._rules(), self.warehouse)

    def trace(self) -> Outcome:
        """Store the raw rows behind every corrected gap of every kept snapshot."""
        return lineage.trace(
            self._snapshots(),
            *self._rules(),
            self._catalogue("series_pairs"),
            self.warehouse,
        )

    def refresh(self) -> Outcome:
        """Run ingest, load and transform in order: the job to schedule."""
        self._keep_catalogue()
        return refresh.refresh(
            self._responses(PUBLISHERS), *self._rules(), self.warehouse
        )

    def backfill(self) -> Outcome:
        """Build and check the facts of every kept snapshot, without fetching."""
        kept = self._snapshots()
        redo = kept.run_dates() if self.options.redo_all else self.options.redo
        return backfill.backfill(kept, *self._rules(), self.warehouse, redo)

    def compact(self) -> Outcome:
        """Rewrite the snapshot files of all runs as one splittable archive."""
        return raw_copies.compact(self._file_snapshots().files(), self.warehouse)

    def publish(self) -> Outcome:
        """Check every run of the staged archive, and publish the newest that passes."""
        return transform.publish_last_good_run(
            *self._archive(), *self._rules(), self.warehouse
        )

    def history(self) -> Outcome:
        """Add the runs that the backfill has built since last time to the history of every fact."""
        if self.options.archived:
            return upkeep.record_history(
                harmonise(*self._archive(), *self._rules()), self.warehouse
            )
        return upkeep.record_history(
            self.warehouse.table("backfill_facts").read(), self.warehouse
        )

    def merge(self) -> Outcome:
        """Upsert the staging tables into a fact table that keeps what a run does not deliver."""
        return upkeep.merge(
            harmonise(*self._staged(), *self._rules()),
            self.warehouse,
            start_from=self._facts(),
        )

    def quarantine(self) -> Outcome:
        """Split the facts of the last build into clean and offending rows."""
        return upkeep.quarantine(
            self._facts("candidate_facts"),
            self._catalogue("indicators"),
            self.warehouse,
        )

    def mart(self) -> Outcome:
        """Replace the dashboard table of newest figures."""
        return upkeep.build_mart(self._facts(), self.warehouse)

    def stream(self) -> Outcome:
        """Keep a table current from the Parquet files that arrive in the input tables' folders."""
        warehouse, inputs = self.warehouse, self._inputs
        make_job, table = {
            "flat-rows": (lambda: raw.SnapshotFlattener(warehouse), "snapshot_files"),
            "fetch-health": (lambda: raw.FetchHealth(warehouse), "api_responses"),
            "pages": (lambda: raw.PageAssembly(warehouse), "api_responses"),
            "new-values": (lambda: facts.NewValues(warehouse), "who_rows"),
            "facts": (lambda: facts.FactUpsert(warehouse), None),
            "quality": (
                lambda: facts.QualityMonitor(warehouse, inputs.indicators),
                None,
            ),
            "gaps": (lambda: facts.WindowGaps(warehouse, inputs.series_pairs), None),
        }[self.options.name]
        job = make_job()
        stream = (
            feeds.watch(inputs, table) if table else feeds.build_fact_stream(inputs)
        )
        job.start(stream, self.options.every).awaitTermination()
        return Outcome(job.result())

    def query(self) -> Outcome:
        """Answer a ready-made question about the warehouse, or else the input tables, and store the answer."""
        answer = queries.all_queries()[self.options.name](
            self.spark, self.options.inputs or self.warehouse.root
        )
        return Outcome(
            self.warehouse.table(f"answer_{self.options.name}").replace(answer)
        )

    @property
    def _inputs(self) -> Inputs:
        if self.options.inputs is None:
            raise MissingInputError(
                "This command reads input tables. Name their folder with --inputs."
            )
        return Inputs(self.spark, self.options.inputs)

    def _catalogue(self, name: str) -> DataFrame:
        if self.options.inputs:
            return self._inputs.read(name)
        kept = self.warehouse.table(name)
        return (
            kept.read()
            if kept.exists()
            else catalogue.create_seed_tables(self.spark)[name]
        )

    def _keep_catalogue(self) -> None:
        for name in CATALOGUE_TABLES:
            if (
                self._inputs.has(name)
                if self.options.inputs
                else not self.warehouse.table(name).exists()
            ):
                self.warehouse.table(name).replace(self._catalogue(name))

    def _rules(self) -> tuple[DataFrame, DataFrame]:
        return self._catalogue("countries"), self._catalogue("indicators")

    def _responses(self, sources: Sequence[str]) -> DataFrame:
        if self.options.archived:
            return self._inputs.api_responses
        countries, indicators = self._rules()
        wanted = indicators.filter(F.col("source").isin(*sources))
        started_at = self.options.started_at or datetime.now(timezone.utc)
        logger.info(
            "Fetching. After a stop, resume with --started-at %s",
            started_at.isoformat(),
        )
        live = publishers.Publishers(connections=self.options.connections)
        return publishers.fetch_catalogue(
            wanted, countries, self.warehouse.table("api_responses"), started_at, live
        )

    def _snapshots(self, latest_only: bool = False) -> snapshots.Snapshots:
        if self.options.raw_folder or self.options.archived:
            return self._file_snapshots(latest_only)
        return LandedSnapshots(self.warehouse)

    def _file_snapshots(self, latest_only: bool = False) -> snapshots.FileSnapshots:
        if self.options.raw_folder:
            return FolderSnapshots(self.spark, self.options.raw_folder, latest_only)
        return snapshots.FileSnapshots(self._inputs.snapshot_files)

    def _archive(self) -> tuple[DataFrame, DataFrame]:
        return self._inputs.who_rows, self._inputs.dhs_rows

    def _staged(self) -> tuple[DataFrame, DataFrame]:
        return (
            get_latest_staged_rows(*self._archive())
            if self.options.archived
            else load.read_staging_tables(self.warehouse)
        )

    def _facts(self, table: str = "facts") -> DataFrame:
        return (
            self._inputs.stored_facts
            if self.options.archived
            else self.warehouse.table(table).read()
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Commands], Outcome]) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--warehouse", default="warehouse", help="folder of the output tables"
        )
        sub.add_argument("--inputs", help="folder of the catalogue and archived tables")
        sub.add_argument(
            "--archived",
            action="store_true",
            help="take this stage's input from --inputs",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result",
        )
        return sub

    names = [name for name in vars(Commands) if not name.startswith("_")]
    subs = {name: add(getattr(Commands, name)) for name in names}
    scope = subs["ingest"].add_mutually_exclusive_group()
    scope.add_argument("--source", choices=[*PUBLISHERS, "both"], default="both")
    scope.add_argument(
        "--audit", action="store_true", help="also audit and export what was landed"
    )
    subs["export"].add_argument(
        "--byte-order-mark", action="store_true", help="mark the files for spreadsheets"
    )
    for name in ("ingest", "refresh"):
        subs[name].add_argument(
            "--connections",
            type=int,
            default=publishers.CONNECTIONS,
            help="requests at a time",
        )
        subs[name].add_argument(
            "--started-at",
            type=datetime.fromisoformat,
            metavar="TIME",
            help="resume the fetch that started then",
        )
    for name in ("load", "export", "audit", "trace", "backfill", "compact"):
        subs[name].add_argument(
            "--raw-folder",
            help="read <date>/<source>/<indicator>.json files from this folder",
        )
    subs["backfill"].add_argument(
        "--redo", nargs="+", default=[], metavar="DATE", help="build these runs again"
    )
    subs["backfill"].add_argument(
        "--redo-all", action="store_true", help="build all runs again"
    )
    subs["report"].add_argument(
        "--window-years",
        type=int,
        default=WINDOW_YEARS,
        help="years a survey describes",
    )
    subs["match"].add_argument(
        "shift_years", type=int, nargs="+", help="any whole numbers; 0 is the same year"
    )
    subs["stream"].add_argument("name", choices=STREAMS)
    subs["stream"].add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    questions = queries.all_queries()
    subs["query"].add_argument(
        "name", choices=list(questions), metavar="name", help="one of the queries below"
    )
    subs["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subs["query"].epilog = "\n".join(
        f"{name:30} {query.__doc__}" for name, query in questions.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    try:
        outcome = options.command(
            Commands(SparkSession.getActiveSession() or build_session(), options)
        )
    except MissingInputError as missing:
        logger.error("%s", missing)
        return 2
    if options.show:
        outcome.result.show(options.show, truncate=60)
    return 1 if outcome.failed else 0
