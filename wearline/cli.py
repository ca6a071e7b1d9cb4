"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass

from wearline.catalog import discover_jobs
from wearline.session import build_session

_PREVIEW_ROWS = 20

# argparse keyword arguments by parameter type. Settings dataclasses expand to one option per
# field, and parameters of other types keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and either save its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="wearline", description="Run a fleet-health job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(settings_cls := parameter.annotation):
            options[name] = settings_cls(
                **{x.name: options.pop(x.name) for x in _iter_parameters(settings_cls)}
            )
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _iter_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the CLI-configurable parameters of a job or settings class.

    ``n_estimators`` is skipped because it is set through the job's ``trees`` parameter.
    """
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.annotation):
            yield from _iter_parameters(parameter.annotation)
        elif (
            parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE and name != "n_estimators"
        ):
            yield parameter


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for parameter in _iter_parameters(job):
        name = parameter.name
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        if parameter.default is parameter.empty:
            parser.add_argument(name, **type_kwargs)
        else:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            parser.add_argument(
                "--" + name.replace("_", "-"), **default_kwargs, **type_kwargs
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result here as Parquet"
    )
