"""CSV files are read back cell by cell, whatever the cells hold."""

from __future__ import annotations

import datetime as dt

import pytest

from setpoint.sources.csv_files import read_csv_table

# Made-up cells that CSV readers tend to change.
CELLS = [None, "", "null", "NaN", "\\N", "\\", " padded ", "a,b", 'say "hi"', "two\nlines", "car\r\nriage", "022",
         '{"k": [1, "x, y"]}', "가온　팔콘스", "﻿mark", '""', "'"]


def quoted(cell: str | None) -> str:
    return "" if cell is None else '"' + cell.replace('"', '""') + '"'


@pytest.fixture
def folder(tmp_path):
    for part, cells in enumerate((CELLS[:6], CELLS[6:])):
        rows = "".join(f"2026-01-0{part + 1},{quoted(c)},{i}\n" for i, c in enumerate(cells))
        (tmp_path / f"part{part}.csv").write_bytes(("﻿day,cell,n\n" + rows).encode())
    return str(tmp_path)


def test_typed_cells_come_back_whole(spark, folder):
    got = read_csv_table(spark, folder, "n bigint, cell string, day date").collect()
    want = [(i, c, dt.date(2026, 1, part + 1)) for part, cells in enumerate((CELLS[:6], CELLS[6:]))
            for i, c in enumerate(cells)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_without_types_every_column_is_text(spark, folder):
    got = read_csv_table(spark, folder)
    assert got.dtypes == [("day", "string"), ("cell", "string"), ("n", "string")]
    assert sorted(map(repr, (r["cell"] for r in got.collect()))) == sorted(map(repr, CELLS))


def test_a_missing_column_or_wrong_type_fails(spark, folder):
    with pytest.raises(Exception, match="(?i)points"):
        read_csv_table(spark, folder, "points int").collect()
    with pytest.raises(Exception, match="(?i)cast"):
        read_csv_table(spark, folder, "cell int").collect()
