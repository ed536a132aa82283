"""Discover the named queries of the flight-delay jobs: public functions that take `(spark, data_dir)`."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from airlag import plans, streaming
from airlag.portable_sql import PACKAGE_FOLDER


def queries_with_sql() -> dict[str, Callable]:
    """Return the named queries that have a `.sql` file with the same name."""
    sql_names = {path.stem for path in PACKAGE_FOLDER.rglob("*.sql")}
    modules_by_package = (
        walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    modules = (
        import_module(module.name)
        for package_modules in modules_by_package
        for module in package_modules
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name in sql_names
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
