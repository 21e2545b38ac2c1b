"""DuckDB statements that state what each report returns, over views named
after the source tables. They are written independently of the Spark plans
and used to check them on small tables."""

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` with the shared steps it builds on in front.

    A first line ``-- after: a b`` puts the common table expressions of
    ``a.sql`` and ``b.sql`` before the statement; without it, statements that
    do not start their own ``WITH`` build on ``_tracked.sql``.
    """
    body = (_HERE / f"{name}.sql").read_text()
    first = body.lstrip().splitlines()[0]
    if first.startswith("-- after: "):
        prefixes = first[len("-- after: "):].split()
    elif body.lstrip().upper().startswith("WITH"):
        return body
    else:
        prefixes = ["_tracked"]
    parts = []
    for i, prefix in enumerate(prefixes):
        text = "\n".join(
            line for line in (_HERE / f"{prefix}.sql").read_text().splitlines()
            if not line.startswith("--")
        ).strip()
        if i > 0 and text.upper().startswith("WITH"):
            text = "," + text[4:]
        parts.append(text)
    return "\n".join(parts) + "\n" + body


def on_shared_steps(body: str) -> str:
    """A statement that builds on ``_tracked.sql`` but isn't a file of its own."""
    return f"{(_HERE / '_tracked.sql').read_text()}\n{body}"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
