"""Jobs: each plan reads the operations tables under a root path and returns a DataFrame.

Reference SQL for a job, where its result can be stated in SQL, sits beside
the job as ``<job name>.sql`` and is loaded with :func:`reference_sql`.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect) that states what job ``name`` returns.

    A file whose first line is ``-- with: <part>`` starts with the shared
    common-table definitions of ``<part>.sqlpart`` (a ``WITH`` list), so each
    returned statement is complete on its own.  ``@name`` stands for the whole
    statement of another job.
    """
    base = resources.files(__package__)
    text = re.sub(r"@(\w+)", lambda m: reference_sql(m[1]).rstrip(), base.joinpath(f"{name}.sql").read_text(encoding="utf-8"))
    first, _, rest = text.partition("\n")
    if first.startswith("-- with:"):
        part = base.joinpath(first.split(":", 1)[1].strip() + ".sqlpart").read_text(encoding="utf-8")
        lines = rest.splitlines()
        notes = []
        while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
            notes.append(lines.pop(0))
        body = "\n".join(lines)
        head = "\n".join(notes + ["WITH", part.rstrip()])
        if body.lstrip().upper().startswith("WITH "):
            return head + ",\n" + body.lstrip()[5:]
        return head + "\n" + body
    return text


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
