"""The command line: one command per job, each with a source folder and a warehouse."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tallystar import retail
from tallystar.functions.dates import parse_load
from tallystar.functions.formats import format_columns
from tallystar.jobs import audit, catalogs, loading, maintenance, model, star_schema
from tallystar.operators.calendar import Calendar, DateRange
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.answer import answer
from tallystar.plans.build import Build, Catalogs
from tallystar.plans.cell_log import answer_cells
from tallystar.plans.report import Between, Report
from tallystar.plans.star import Star
from tallystar.session import build_session
from tallystar.sources.folder import Source
from tallystar.sources.warehouse import Warehouse
from tallystar.streaming import catalog as catalog_streams
from tallystar.streaming import sales as sales_streams

STREAMS = ("ingest", "preaggregate", "daily-store-days", "yoy", "signatures", "misses")

_REPEATABLE_ARG_OPTIONS = {"action": "append", "default": []}


@dataclass(frozen=True)
class Run:
    """What one command works on. Its public methods are the commands."""

    source: Source
    warehouse: Warehouse
    calendar: Calendar
    definition: SetDefinition
    options: argparse.Namespace

    def rebuild(self) -> None:
        """Rebuild catalogs and pre-aggregate, continuing a stopped run if there is one."""
        model.rebuild_from_source(*self._job, self.options.ranges_per_step)

    def report(self) -> DataFrame:
        """Answer a report, from the published pre-aggregate wherever a cell allows it."""
        filters = {
            column: Between(**wanted) if isinstance(wanted, dict) else wanted
            for column, wanted in self.options.filters.items()
        }
        measures = retail.measures(*self.options.measures)
        depth = self.options.subtotals_from
        report = Report(measures, self.options.by, filters, depth, ordered=True)
        build = None if self.options.direct else Build.latest(self.warehouse)
        star = retail.load_star(self.source, report.columns, self.calendar)
        if self.options.as_built:
            star = replace(star, sales=build.covered(star.sales))
        rows = answer(star, report, build)
        return format_columns(rows, retail.FORMATS) if self.options.formatted else rows

    def build_and_report(self) -> DataFrame:
        """Rebuild, then publish every measure per category and subcategory."""
        return model.build_and_report(*self._job)

    def answer_cells(self) -> DataFrame:
        """Answer every cell of the query log."""
        star = retail.load_star(self.source, calendar=self.calendar)
        return answer_cells(
            star, self.source.table("report_cells"), Build.latest(self.warehouse)
        )

    def build_catalogs(self) -> DataFrame:
        """Publish the catalog tables alone and show their control totals."""
        products = retail.load_products(self.source)
        stored = catalogs.build_catalogs(
            self.warehouse, products, self.definition, self.calendar
        )
        return catalogs.compute_control_totals(stored)

    def count_range(self) -> DataFrame:
        """Count one named range with the published catalogs."""
        stored = Catalogs(self.warehouse.latest())
        return catalogs.count_range(stored, self._sales(), self.options.range_name)

    def refresh(self) -> None:
        """Count the named ranges again."""
        maintenance.refresh_ranges(
            self.warehouse, self._sales(), self.options.range_names
        )

    def roll_forward(self) -> None:
        """Move to another reporting day or add ranges, counting only the new ones."""
        maintenance.roll_forward(self.warehouse, self._sales(), self.calendar)

    def merge(self) -> None:
        """Merge the loads that the pre-aggregate does not cover yet."""
        maintenance.merge_new_loads(
            self.warehouse, self._sales(), self.options.fold_every
        )

    def retract(self) -> None:
        """Take wrongly sent loads out of the pre-aggregate and of its reports."""
        maintenance.retract_loads(self.warehouse, self._sales(), self.options.loads)

    def compact_counts(self) -> None:
        """Rewrite the pre-aggregate with its increments and without vanished sets."""
        maintenance.compact_counts(self.warehouse)

    def stale_ranges(self) -> DataFrame:
        """Show which ranges the loads that came after the build put out of date."""
        star = retail.load_star(self.source, [], self.calendar)
        build = Build.latest(self.warehouse)
        return audit.compute_staleness(
            star, build.ranges, min(build.coverage.values()).next_moment
        )

    def update_sets(self) -> None:
        """Follow changed products, or add groupings, by counting only the new sets."""
        maintenance.update_sets(
            self.warehouse, retail.load_products(self.source), self.definition
        )

    def audit(self) -> DataFrame:
        """Compare every stored total with a count on the sales, and fail on a difference."""
        return audit.audit(Build.latest(self.warehouse), self._sales())

    def load_sales(self) -> None:
        """Load the sales, setting aside the rows that no report can place."""
        loading.load_sales(self.source, self.warehouse, self.calendar)

    def process_model(self) -> DataFrame:
        """Load and validate all tables of the model, and show the load report."""
        return model.build_load_report(model.process_model(*self._job).version)

    def update_model(self) -> None:
        """Bring a processed model up to date with new loads, product changes and the given day."""
        model.update_model(self.source, self.warehouse, self.calendar.as_of)

    def build_star(self) -> None:
        """Build the dense star from the web shop's sources."""
        star_schema.build_star(self.source, self.warehouse, self.calendar)

    def stream(self) -> None:
        """Run a streaming job."""
        source = self.source
        warehouse = self.warehouse
        every = self.options.every
        starters = {
            "ingest": lambda: sales_streams.ingest(self._streamed(), warehouse, every),
            "preaggregate": lambda: sales_streams.maintain_preaggregate(
                self._streamed(), warehouse, self.definition, every
            ),
            "daily-store-days": lambda: sales_streams.maintain_daily_store_days(
                self._streamed(), warehouse, every
            ),
            "yoy": lambda: sales_streams.maintain_yoy(
                self._streamed(), warehouse, every
            ),
            "signatures": lambda: catalog_streams.maintain_signatures(
                source.stream("product_updates"),
                source.table("products"),
                retail.MONITORED_GROUPS,
                warehouse,
                every,
            ),
            "misses": lambda: catalog_streams.monitor_misses(
                source.stream("report_cells"),
                retail.load_products(source),
                Catalogs(warehouse.latest()).catalog,
                self.calendar,
                warehouse,
                every,
            ),
        }
        starters[self.options.job]().awaitTermination()

    def expired(self) -> None:
        """List the folders that the last versions no longer use."""
        for path in self.warehouse.expired_paths(self.options.keep_versions):
            print(path)

    @property
    def _job(self) -> tuple[Source, Warehouse, Calendar, SetDefinition]:
        return self.source, self.warehouse, self.calendar, self.definition

    def _sales(self) -> DataFrame:
        self.source.verify("fact_sales")
        return self.source.table("fact_sales")

    def _streamed(self) -> Star:
        star = retail.load_star(self.source, calendar=self.calendar)
        return replace(star, sales=self.source.stream("fact_sales"))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Run], DataFrame | None]) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        one = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        one.set_defaults(run=run)
        one.add_argument("source", help="folder of the source tables")
        one.add_argument("warehouse", help="folder that tables are published in")
        one.add_argument(
            "--output", help="new folder for a result, which is otherwise shown"
        )
        kept = one.add_argument_group(
            "model", "What is left out stays as it was last published."
        )
        for day in ("--as-of", "--first-day", "--last-day"):
            kept.add_argument(day, type=date.fromisoformat)
        kept.add_argument(
            "--add-range",
            nargs=3,
            metavar=("NAME", "FIRST", "LAST"),
            **_REPEATABLE_ARG_OPTIONS,
        )
        kept.add_argument(
            "--add-grouping",
            nargs=2,
            metavar=("NAME", "SQL"),
            **_REPEATABLE_ARG_OPTIONS,
        )
        return one

    command(Run.rebuild).add_argument("--ranges-per-step", type=int)
    report = command(Run.report)
    report.add_argument("--measures", nargs="+", choices=retail.MEASURES, required=True)
    report.add_argument("--by", nargs="+", default=[])
    report.add_argument(
        "--filters", type=json.loads, default={}, help="JSON object by column"
    )
    report.add_argument("--subtotals-from", type=int, metavar="DEPTH")
    basis = report.add_mutually_exclusive_group()
    basis.add_argument("--direct", action="store_true", help="count on the sales only")
    basis.add_argument(
        "--as-built", action="store_true", help="ignore loads newer than the build"
    )
    report.add_argument(
        "--formatted", action="store_true", help="give values as display text"
    )
    command(Run.build_and_report)
    command(Run.answer_cells)
    command(Run.build_catalogs)
    command(Run.count_range).add_argument("range_name")
    command(Run.refresh).add_argument("range_names", nargs="+")
    command(Run.roll_forward)
    merge = command(Run.merge)
    merge.add_argument(
        "--fold-every", type=int, default=1, help="merges per rewrite of the counts"
    )
    command(Run.retract).add_argument(
        "loads", nargs="+", type=parse_load, help="moments or days"
    )
    for run in (Run.stale_ranges, Run.update_sets, Run.compact_counts, Run.audit):
        command(run)
    for run in (Run.load_sales, Run.process_model, Run.update_model, Run.build_star):
        command(run)
    stream = command(Run.stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="like '1 hour'; default: catch up once and stop"
    )
    command(Run.expired).add_argument("--keep-versions", type=int, default=2)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    spark = build_session()
    source = Source(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    result = options.run(
        Run(source, warehouse, *_resolve_model_config(warehouse, options), options)
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(100, truncate=40)


def _resolve_model_config(
    warehouse: Warehouse, options: argparse.Namespace
) -> tuple[Calendar, SetDefinition]:
    """The published calendar and set definition, or the standard ones, changed by the options."""
    calendar = retail.CALENDAR
    definition = retail.PRODUCT_SETS
    published = Catalogs(warehouse.latest())
    if "range_catalog" in published.version.tables:
        calendar = published.calendar
        definition = published.definition
    added = {
        name: DateRange(*map(date.fromisoformat, ends))
        for name, *ends in options.add_range
    }
    calendar = Calendar(
        options.first_day or calendar.first,
        options.last_day or calendar.last,
        options.as_of or calendar.as_of,
        {**calendar.extra_ranges, **added},
    )
    return calendar, definition.extended(dict(options.add_grouping))
