"""Run a job from the command line: ``python -m featurequery JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from featurequery import jobs
from featurequery.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose only required parameters are ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and not name.startswith("_")
                and not module_info.name.endswith(".tables")
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("write")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("featurequery").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="featurequery", description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--write",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if param.default is None else type(param.default)
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )
    return parser
