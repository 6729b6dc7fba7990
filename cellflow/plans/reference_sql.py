"""Reference SQL (DuckDB) for the batch jobs, used to test them.

Each ``sql/<name>.sql`` states what job ``<name>`` returns over the same
tables, registered as views under their own names.  Queries read the decoded
feed through two relations the composer defines: ``decoded_feed`` (every
message with the twelve CDR fields and its raw ``body``) and ``decoded``
(the same without ``body``).  ``@name@`` stands for the result of another job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_DECODER = "decoded_feed"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _DECODER)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    return compose((SQL_DIR / f"{name}.sql").read_text())


def compose(query: str) -> str:
    """Prefix a query over ``decoded``/``decoded_feed`` with the decoding step."""
    decoder = _strip_comments((SQL_DIR / f"{_DECODER}.sql").read_text())
    body = re.sub(r"@(\w+)@", lambda m: f"({_strip_comments((SQL_DIR / f'{m[1]}.sql').read_text())})", _strip_comments(query))
    prefix = (
        f"WITH decoded_feed AS (\n{decoder}\n),\n"
        "decoded AS (SELECT * EXCLUDE (body) FROM decoded_feed)"
    )
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"
