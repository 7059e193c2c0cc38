"""Reference SQL for the named jobs, written for DuckDB over the archive tables
registered as views under their table names. Tests run each file beside the
Spark job it describes and compare the results."""

from __future__ import annotations

from importlib import resources

from paperlens.functions.text import ENGLISH_STOP_WORDS


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Incremental and streaming jobs converge to the batch job over the whole table,
# so they share its reference SQL.
SAME_RESULT_AS = {
}


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``, with ``{{ENGLISH_STOP_WORDS}}`` expanded."""
    name = SAME_RESULT_AS.get(name, name)
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{{ENGLISH_STOP_WORDS}}", _sql_list(ENGLISH_STOP_WORDS))


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(files + list(SAME_RESULT_AS))
