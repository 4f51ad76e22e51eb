"""Registry of the predefined queries, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from tapehouse.queries import builds, filings, index, prices, quality, research, symbols


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    symbols, prices, quality, index, filings, builds, research
)
