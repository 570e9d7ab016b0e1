"""Reference implementations of the jobs in DuckDB SQL, which the tests compare results against.

Each package keeps its specs in a ``sql`` folder, one file per job or shared step. A file declares
its dependencies in a ``-- uses:`` line, and reads a data folder's tables by name. A ``table=step``
dependency substitutes a step for a table, and a ``{step}`` placeholder expands to that step as a
subquery over whichever tables are in scope there.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY = re.compile(r"\{([a-z_]+)\}")


def list_spec_files() -> dict[str, Path]:
    """Return the paths of all SQL specs in the library, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_spec(name: str) -> str:
    """Load a job's SQL spec as a single self-contained query."""
    return prepend_dependencies(list_spec_files()[name].read_text(encoding="utf-8"))


def prepend_dependencies(statement: str) -> str:
    """Expand subquery placeholders and prepend all direct and transitive dependencies as CTEs."""
    paths, ctes = list_spec_files(), {}

    def collect_dependencies(sql: str) -> None:
        for dependency in " ".join(_USES.findall(sql)).split():
            name, _, source = dependency.partition("=")
            if name not in ctes:
                cte_sql = paths[source or name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                ctes[name] = f"{name} AS (\n{cte_sql})"

    collect_dependencies(statement)
    statement = _SUBQUERY.sub(lambda match: f"(\n{load_spec(match[1])})", statement)
    if not ctes:
        return statement
    return "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes.values()), statement)
