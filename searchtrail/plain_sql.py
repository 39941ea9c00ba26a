"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements live in each package's ``sql`` directory. They implement the definitions directly and
are not optimized for scale, so they serve as both a readable specification and an independent check
of the Spark jobs.
"""

from importlib.resources import files

_SHARED_RELATIONS = (
    "sources/targets",
    "sources/current_files",
    "operators/log_terms",
    "operators/file_scope_terms",
)


def load_statement(name: str, lines_relation: str = "table_lines") -> str:
    """Load the statement ``<package>/<name>``, such as ``analytics/query_stats``, and add the shared CTEs.

    See :func:`with_shared_ctes`.
    """
    return with_shared_ctes(table_statement(name), lines_relation)


def with_shared_ctes(query: str, lines_relation: str = "table_lines") -> str:
    """Prepend the CTEs that derive ``lines``, ``blocks``, ``mentions``, ``searches``, etc. from the input tables.

    :param lines_relation: ``table_lines`` to read the shipped lines, ``file_lines`` to read the delivered files,
        or ``merged_lines`` to read both, with the delivered files taking precedence.
    """
    shared_ctes = list(map(table_statement, _SHARED_RELATIONS))
    input_ctes = ",\n".join(shared_ctes[:2])
    term_ctes = ",\n".join(shared_ctes[2:])
    return f"WITH {input_ctes},\nlines AS (FROM {lines_relation}),\n{term_ctes}\nFROM (\n{query}\n)"


def count_changes() -> str:
    """Return the SQL that compares daily quick search opens before and after merging the delivered files."""
    old_sql, new_sql = (
        load_statement("operators/daily_open_counts", relation)
        for relation in ("table_lines", "merged_lines")
    )
    return f"WITH old_counts AS ({old_sql}), new_counts AS ({new_sql})\n{table_statement('plans/count_changes')}"


def table_statement(name: str) -> str:
    """Read the raw statement ``<package>/<name>``, without the shared CTEs."""
    package, _, stem = name.partition("/")
    return (
        (files("searchtrail") / package / "sql" / f"{stem}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
