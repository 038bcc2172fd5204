"""Discovery of the reports that can be run by name on a directory of tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabknn import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    reports = {
        name: report
        for module in modules
        for name, report in inspect.getmembers(module, _is_report)
    }
    return dict(sorted(reports.items()))


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
