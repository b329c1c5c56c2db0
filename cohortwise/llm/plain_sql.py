"""DuckDB SQL reference implementations of selected queries. Not designed to scale."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

NEAR_DUPLICATE_COMPONENTS = (_SQL_DIR / "near_duplicate_components.sql").read_text()
REPETITION_VERDICTS = (_SQL_DIR / "repetition_verdicts.sql").read_text()
