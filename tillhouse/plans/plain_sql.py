"""Load the DuckDB reference queries stored in ``.sql`` files next to the jobs.

The queries ignore scale and streaming, and share no logic with the Spark code, so tests can compare
the two. A query may select from any other by its file name, and may use the macros below.
"""

import re
from functools import cache
from pathlib import Path

_TIME_FIELD = """CASE
    WHEN regexp_full_match(@, '[0-9]{13}') THEN TRY_CAST(@ AS BIGINT)
    WHEN regexp_full_match(@, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}') AND @ NOT LIKE '0000%'
        THEN epoch_ms(try_strptime(@, '%Y-%m-%d %H:%M:%S')) - 28800000
END"""
_DAY = "epoch_ms(@ + 28800000)::DATE"

# ``$name(argument)`` expands to the template with ``@`` replaced by the argument.
_MACROS = {
    "whole": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN TRY_CAST(@ AS BIGINT) END",
    "amount": "CASE WHEN regexp_full_match(@, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(@ AS DECIMAL(16,2)) END",
    "millis": "CASE WHEN regexp_full_match(@, '[0-9]{13}') THEN TRY_CAST(@ AS BIGINT) END",
    "time_field": _TIME_FIELD,
    "day": _DAY,
    "field_day": _DAY.replace("@", _TIME_FIELD) + "::VARCHAR",
    "clock": "strftime(epoch_ms(@ + 28800000), '%Y-%m-%d %H:%M:%S')",
    "total": "coalesce(sum(@), 0)::DECIMAL(38,2)",
}


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def load_sql(name: str) -> str:
    """Return the query in ``<name>.sql``, expanded and ready to run against the input tables."""
    return expand_sql(f"SELECT * FROM {name}")


def expand_sql(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs and expand all macros."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _files() and name not in ctes:
                body = _files()[name].read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_ctes(query)
    full_query = "WITH " + ",\n".join(ctes.values()) + "\n" + query
    return re.sub(
        r"\$(\w+)\(([^()]*)\)",
        lambda match: _MACROS[match[1]].replace("@", f"({match[2]})"),
        full_query,
    )
