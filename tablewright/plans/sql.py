"""DuckDB statements of the jobs, kept as .sql files beside the job code.

Each ``<job>.sql`` file in this folder states the job's result in plain SQL over the
input tables registered as views under their names. Tests run them on DuckDB and
compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

from tablewright.functions.text import ENGLISH_STOP_WORDS

_HERE = Path(__file__).parent
# Statements name the stop-word list by this placeholder; it becomes a list literal.
STOP_WORDS_PLACEHOLDER = "{{STOP_WORDS}}"


def stop_words_literal() -> str:
    """The English stop words as a DuckDB list literal."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def oracle_statements() -> dict[str, str]:
    """Map of job name to its DuckDB statement."""
    words = stop_words_literal()
    return {
        p.stem: p.read_text().replace(STOP_WORDS_PLACEHOLDER, words)
        for p in sorted(_HERE.glob("*.sql"))
    }
