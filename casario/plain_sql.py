"""Reference implementations of the table queries in DuckDB SQL, not tuned for scale. Tests check the Spark jobs against them.

The queries are in the ``sql`` directories next to the jobs, and expect each input table as a view of the same name.
A file whose first line is ``-- uses: a, b`` can also reference the results of ``a.sql`` and ``b.sql`` by those names.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, including its dependencies as CTEs."""
    candidate_paths = [
        resources.files("casario") / package / "sql" / f"{name}.sql"
        for package in ("plans", "streaming")
    ]
    sql = next(
        (path for path in candidate_paths if path.is_file()), candidate_paths[0]
    ).read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = [
        dependency.strip()
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{load_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
