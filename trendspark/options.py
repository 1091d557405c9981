"""Generate command-line options from a job's signature. Settings objects are flattened to one option per field."""

import argparse
import dataclasses
import datetime
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from trendspark.models.classifier import ClassifierSettings
from trendspark.operators.tuning import Candidate, parameter_grid


def _make_list_parser(
    parse_item: Callable[[str], object], separator: str = ","
) -> Callable[[str], tuple]:
    return lambda text: tuple(parse_item(item) for item in text.split(separator))


def _parse_classifier_settings(text: str) -> ClassifierSettings:
    field_types = inspect.get_annotations(ClassifierSettings)
    raw_values = dict(item.split("=") for item in text.split(","))
    return ClassifierSettings(
        **{
            name: field_types.get(name, str)(value)
            for name, value in raw_values.items()
        }
    )


_PAIRS_PARSER = _make_list_parser(_make_list_parser(int, ":"))

# Maps each type annotation to its (parser, metavar) pair.
_PARSERS_BY_TYPE = {
    str: (str, "TEXT"),
    str | None: (str, "TEXT"),
    int: (int, "N"),
    int | None: (int, "N"),
    float: (float, "X"),
    float | None: (lambda text: None if text == "none" else float(text), "X|none"),
    Fraction: (Fraction, "SHARE"),
    datetime.datetime: (datetime.datetime.fromisoformat, "TIME"),
    tuple[int, ...]: (_make_list_parser(int), "N,..."),
    tuple[str, ...]: (_make_list_parser(str), "TEXT,..."),
    Sequence[str]: (_make_list_parser(str), "TEXT,..."),
    Sequence[datetime.date]: (
        _make_list_parser(datetime.date.fromisoformat),
        "DATE,...",
    ),
    Sequence[float]: (_make_list_parser(float), "X,..."),
    tuple[tuple[int, int], ...]: (_PAIRS_PARSER, "N:N,..."),
    tuple[tuple[tuple[int, int], ...], ...]: (
        _make_list_parser(_PAIRS_PARSER, "/"),
        "N:N,.../...",
    ),
    Sequence[ClassifierSettings]: (
        _make_list_parser(_parse_classifier_settings, "/"),
        "units=N,epochs=N,.../...",
    ),
}


class _OptionGroup(NamedTuple):
    """A group of options that are combined into a single job argument."""

    build: Callable
    parameters: list[inspect.Parameter]


def add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option to the parser for each job parameter, expanding settings objects into their fields."""
    for parameter in _flatten_parameters(_get_parameters(job)):
        parse_value, metavar = _PARSERS_BY_TYPE[parameter.annotation]
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=parse_value,
            metavar=metavar,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )


def build_job_arguments(
    job: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed options."""
    return _build_arguments(_get_parameters(job), options)


def _build_arguments(
    parameters: Sequence[inspect.Parameter], options: Mapping[str, object]
) -> dict[str, object]:
    arguments = {}
    for parameter in parameters:
        if group := _get_option_group(parameter):
            if fields := _build_arguments(group.parameters, options):
                arguments[parameter.name] = group.build(**fields)
        elif parameter.name in options:
            arguments[parameter.name] = options[parameter.name]
    return arguments


def _flatten_parameters(
    parameters: Sequence[inspect.Parameter],
) -> Iterator[inspect.Parameter]:
    for parameter in parameters:
        yield from (
            _flatten_parameters(group.parameters)
            if (group := _get_option_group(parameter))
            else [parameter]
        )


def _get_option_group(parameter: inspect.Parameter) -> _OptionGroup | None:
    default = parameter.default
    if parameter.annotation == Sequence[Candidate]:
        return _OptionGroup(parameter_grid, _get_parameters(parameter_grid))
    if isinstance(default, Candidate) or dataclasses.is_dataclass(default):
        fields = [
            field.replace(default=getattr(default, field.name))
            for field in _get_parameters(type(default))
        ]
        return _OptionGroup(
            partial(type(default), **{field.name: field.default for field in fields}),
            fields,
        )
    return None


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]
