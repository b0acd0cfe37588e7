"""Find the library's queries by name, and the plain SQL that states what each one returns."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwind import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent


def all_queries() -> dict[str, Query]:
    """Every public function that gives a DataFrame from just `(spark, data_dir)`, by name."""
    modules = (
        import_module(found.name)
        for package in (plans, streaming)
        for found in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    members = (
        member for module in modules for member in inspect.getmembers(module, _is_query)
    )
    return dict(sorted(members, key=lambda member: (member[1].__module__, member[0])))


def _is_query(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    signature = inspect.signature(candidate)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def load_reference_sql(query: Query) -> str | None:
    """DuckDB SQL over the source tables that gives the same rows, if SQL can state them.

    It is in `<name>.sql` beside the query's module, and is written the obvious way, joining first
    and grouping later, so that it checks the Spark plan instead of repeating it. A first line
    `-- uses: a, b` makes the results of `a.sql` and `b.sql` available under those names.
    """
    files = {path.stem: path for path in _PACKAGE_FOLDER.rglob("*.sql")}

    def expand(name: str) -> str:
        text = files[name].read_text(encoding="utf-8")
        uses = re.match(r"-- uses: (.*)", text)
        if uses is None:
            return text
        relations = ",\n".join(
            f"{used} AS (\n{expand(used)})" for used in uses[1].split(", ")
        )
        return f"WITH {relations}\nSELECT * FROM (\n{text})\n"

    return expand(query.__name__) if query.__name__ in files else None
