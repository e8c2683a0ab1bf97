"""Expected results for each job, from its companion SQL file or brute-force implementation."""

from pathlib import Path

import duckdb

import placemill
from placemill.jobs import JOBS
from tests.brute_force import crawling, discovery, handover, pages, places
from tests.support import Tables

_PACKAGE = Path(placemill.__file__).parent
SQL_FILES = {path.stem: path for path in _PACKAGE.rglob("*.sql") if path.stem in JOBS}
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (pages, crawling, places, handover, discovery)
    for name, function in vars(module).items()
    if name in JOBS
}
EXACT_JOBS = sorted(SQL_FILES | REFERENCE_IMPLEMENTATIONS)


def expected_rows(job: str, tables: Tables) -> list[tuple]:
    if job in REFERENCE_IMPLEMENTATIONS:
        return list(REFERENCE_IMPLEMENTATIONS[job](tables))
    with duckdb.connect() as connection:
        for table_path in Path(tables.folder).glob("*.parquet"):
            parquet_glob = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(parquet_glob)).create_view(table_path.stem)
        return connection.sql(SQL_FILES[job].read_text(encoding="utf-8")).fetchall()
