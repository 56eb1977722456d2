"""DuckDB SQL that states what some queries return, over views named after
the tables. Each file is named for the query whose result it computes; the
tests compare the Spark query with it.

A file may instead say ``-- same as: <name>``: the query returns what that
one returns (a stream kept current equals the batch result).

A file may start with ``-- uses: <fragment> ...``: the named ``_*.sql``
fragments hold shared common table expressions and are placed, in order, in
one ``WITH RECURSIVE`` clause in front of the file's own text (which may
continue that clause with ``, name AS (...)``).
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def _assemble(body: str) -> str:
    first, _, rest = body.partition("\n")
    if first.startswith("-- same as:"):
        return _assemble(_text(first[len("-- same as:"):].strip() + ".sql"))
    if not first.startswith("-- uses:"):
        return body
    fragments = [_text(f"{n}.sql").strip() for n in first[len("-- uses:"):].split()]
    cte = ",\n".join(fragments)
    return f"WITH RECURSIVE {cte}\n{rest.lstrip()}"


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every non-fragment ``.sql`` file here."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql") and not item.name.startswith("_"):
            out[item.name[:-4]] = _assemble(item.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))
