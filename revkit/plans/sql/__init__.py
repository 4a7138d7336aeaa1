"""DuckDB SQL that states what a job returns, used by the tests as an independent check.

Each ``<name>.sql`` file computes the same result as the job of that name, over views named
after the raw tables.  Shared fragments are written once in ``_fragments.sql`` and spliced in
where a file says ``{fragment_name}``; the stop-word lists come from ``revkit.functions.text``.
"""

from __future__ import annotations

import re
from pathlib import Path

from revkit.functions import text as T

HERE = Path(__file__).parent


def _sql_list(words: list[str]) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _fragments() -> dict[str, str]:
    parts: dict[str, str] = {}
    current = None
    for line in (HERE / "_fragments.sql").read_text().splitlines():
        m = re.match(r"^-- fragment: (\w+)", line)
        if m:
            current = m.group(1)
            parts[current] = ""
        elif current:
            parts[current] += line + "\n"
    parts["english_stop_words"] = _sql_list(T.ENGLISH_STOP_WORDS)
    parts["keyphrase_extra_words"] = _sql_list(T.KEYPHRASE_EXTRA_STOP_WORDS)
    parts["sentiment_extra_words"] = _sql_list(T.SENTIMENT_PROS_CONS_EXTRA)
    parts["classifier_extra_words"] = _sql_list(T.CLASSIFIER_EXTRA_STOP_WORDS)
    parts["demo_terms"] = _sql_list(T.DEMO_SYNONYM_TERMS)
    return parts


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The SQL of one job with its shared fragments filled in."""
    text = (HERE / f"{name}.sql").read_text()
    frags = _fragments()
    for _ in range(3):
        text = re.sub(r"\{(\w+)\}", lambda m: frags.get(m.group(1), m.group(0)), text)
    return text
