"""DuckDB SQL reference implementations that independently verify many queries on the same tables.

Each file contains one ``SELECT`` and may reference other files in this directory by name, like
views. The statements follow the definitions literally and are not optimized for performance.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies inlined as CTEs."""
    known_names = set(names())
    sql_by_name = {}
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files(__name__).joinpath(f"{current}.sql").read_text()
        deps[current] = sorted(
            known_names.intersection(
                re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current])
            )
        )
        pending += [dep for dep in deps[current] if dep not in sql_by_name]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
