"""Expected-result SQL, one file per job named after it: what the job returns, stated over the
input tables registered as views under their table names. Used to test the jobs."""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
