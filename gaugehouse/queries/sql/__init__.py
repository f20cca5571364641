"""Simple DuckDB SQL reference implementations of the built-in jobs.

The queries share no code with the jobs and ignore scalability, so they serve as independent test
oracles. A file can reference another file, including those in ``steps/``, by name as if it were a
view. The directive ``-- readings := loaded_readings`` resolves every reference to the first name to
the second file.
"""

import re
from importlib.resources import files

_FOLDERS = (files(__name__), files(__name__) / "steps")


def is_defined(name: str) -> bool:
    """Return whether the named job has a reference query."""
    return (_FOLDERS[0] / f"{name}.sql").is_file()


def _read_sql(name: str) -> str | None:
    candidates = (folder / f"{name}.sql" for folder in _FOLDERS)
    return next(
        (file.read_text(encoding="utf-8") for file in candidates if file.is_file()),
        None,
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the tables, with its dependencies inlined as CTEs."""
    overrides = dict(re.findall(r"^-- (\w+) := (\w+)$", _read_sql(name), re.MULTILINE))
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        if cte_name not in ctes and (
            sql := _read_sql(overrides.get(cte_name, cte_name))
        ):
            for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                collect_ctes(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    collect_ctes(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
