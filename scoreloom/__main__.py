"""Run a built-in plan: ``python -m scoreloom <plan> <tables folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans import (
    datasets,
    explanations,
    features,
    metrics,
    scoring,
    streams,
    training,
)


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            scoring,
            streams,
            datasets,
            metrics,
            features,
            training,
            explanations,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    plans = discover_plans()
    parser = argparse.ArgumentParser(
        prog="scoreloom",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="plans:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(plan)}" for name, plan in plans.items()
        ),
    )
    parser.add_argument(
        "plan", choices=plans, metavar="plan", help="one of the plans below"
    )
    parser.add_argument("tables", help="the folder that holds the standard tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; by default its first rows are shown",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"scoreloom {args.plan}").config(
        "spark.ui.enabled", False
    )
    result_df = plans[args.plan](builder.getOrCreate(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
