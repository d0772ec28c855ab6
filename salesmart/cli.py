"""Run a warehouse job or SQL query, then show, save or validate its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import WAREHOUSE_TABLES, Table
from salesmart.plans import get_all_jobs
from salesmart.session import session_builder
from salesmart.storage.csv_export import write_csv
from salesmart.storage.scratch import checkpoint
from salesmart.storage.store import Store
from salesmart.warehouse.publishing import attach_warehouse

# Exit code when a row matches --fail-if. Python already uses 1 for errors, and argparse uses 2 for invalid usage.
EXIT_CHECK_FAILED = 3


def _parse_table_arg(name: str) -> Table:
    for table in WAREHOUSE_TABLES:
        if table.name == name:
            return table
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(map(str, WAREHOUSE_TABLES))}"
    )


# argparse settings for each job keyword parameter.
_JOB_OPTIONS = {
    "output_dir": {
        "help": "where to write; without it the run is a trial whose output is discarded"
    },
    "stg": {"help": "catalog namespace for the output's staging layer"},
    "dw": {"help": "catalog namespace for the output's warehouse layer"},
    "reset": {
        "action": "store_true",
        "help": "first drop the tables and views of both namespaces",
    },
    "correct_financials": {
        "action": "store_true",
        "help": "correct impossible sales and profit figures first",
    },
    "standardize_cities": {
        "action": "store_true",
        "help": "give each city its most used spelling first",
    },
    "single_file": {
        "action": "store_true",
        "help": "write one file; for small reports only",
    },
    "table": {"type": _parse_table_arg, "help": "the table to lay out"},
    "by": {"nargs": "+", "help": "the columns to sort by"},
    "rules": {
        "type": json.loads,
        "help": 'named SQL predicates as JSON, such as {"cheap": "sales < 100"}',
    },
    "k": {"type": int, "help": "how many to return"},
    "year": {"type": int, "help": "the first year that is held out from training"},
    "cost_shares": {
        "type": float,
        "nargs": 2,
        "help": "the lowest and highest believable cost as a share of price",
    },
    "longest_wait": {
        "type": int,
        "help": "the days of waiting beyond which the risk of a return stops growing",
    },
    "files_per_batch": {"type": int, "help": "the most input files in one micro-batch"},
    "interval": {"help": "keep polling for new files this often, such as '1 minute'"},
    "statement": {"help": "one SELECT statement"},
    "query": {"required": True, "help": "one SELECT statement"},
}

# Options for handling the DataFrame that a job returns.
_RESULT_OPTIONS = {
    "rows": {"type": int, "default": 20, "help": "how many result rows to show"},
    "save": {"metavar": "FOLDER", "help": "write the whole result to this new folder"},
    "save_as": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "the format of the saved result",
    },
    "fail_if": {
        "metavar": "CONDITION",
        "help": f"exit with status {EXIT_CHECK_FAILED} if a result row meets this SQL condition, such as 'violations > 0'",
    },
}


def _sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run an ad hoc Spark SQL query against a warehouse directory.

    Staging tables are available under ``stg`` (e.g. ``stg.orders``), and the star schema and report views under ``dw``
    (e.g. ``dw.sales_fact``, ``dw.customers_summary``). These names are registered for this run only.
    """
    attach_warehouse(Store(spark, data_dir))
    return spark.sql(query)


Commands = Mapping[str, Callable[..., DataFrame]]

_COMMANDS = get_all_jobs() | {"sql": _sql}


def _to_cli_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def build_parser(
    jobs: Commands = _COMMANDS, description: str = __doc__
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving help from its docstring and options from its signature."""
    parser = argparse.ArgumentParser(prog="salesmart", description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        summary = job_doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job_doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                _to_cli_flag(option), default=argparse.SUPPRESS, **_JOB_OPTIONS[option]
            )
        result_group = subparser.add_argument_group("what to do with the result")
        for option, settings in _RESULT_OPTIONS.items():
            result_group.add_argument(_to_cli_flag(option), **settings)
    return parser


def _handle_result(
    result: DataFrame, rows: int, save: str | None, save_as: str, fail_if: str | None
) -> int:
    """Save, show and validate a job's result, computing it only once. Return the exit code."""
    if save and save_as == "parquet":
        result.write.parquet(save)
        result = result.sparkSession.read.schema(result.schema).parquet(save)
    elif save or fail_if:
        result = checkpoint(result)
        if save:
            write_csv(result, save)
    result.show(rows, truncate=False)
    if fail_if and not result.filter(fail_if).isEmpty():
        print(f"Rows where {fail_if}:")
        result.filter(fail_if).show(rows, truncate=False)
        return EXIT_CHECK_FAILED
    return 0


def main(
    argv: Sequence[str] | None = None,
    commands: Commands = _COMMANDS,
    about: str = __doc__,
) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    args = vars(build_parser(commands, about).parse_args(argv))
    name = args.pop("job")
    result_options = {option: args.pop(option) for option in _RESULT_OPTIONS}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)

    builder = session_builder(f"salesmart {name}")
    if name == "sql":
        # Use an in-memory catalog so that registering tables never overwrites those in a shared metastore.
        builder = builder.config("spark.sql.catalogImplementation", "in-memory").config(
            "spark.log.level", "ERROR"
        )
    spark = builder.getOrCreate()
    exit_code = _handle_result(commands[name](spark, **args), **result_options)
    if "output_dir" in args:
        store = Store(spark, args["output_dir"])
        for table in store.names():
            print(table, *store.folders(table))
    return exit_code
