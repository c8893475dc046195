"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the result it computes and reads the stored tables as
views under their own names. The tests compare the Spark jobs with them.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
