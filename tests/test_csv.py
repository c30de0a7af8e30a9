"""Headed CSV extract files: header mapping, text cells, quoting."""

from __future__ import annotations

import pytest

from churnkit.sources.extract_csv import MissingHeaderError, read_extract_csv
from churnkit.sources.schema import RAW_HEADERS


def test_csv_missing_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CustomerID,Gender\nx,y\n")
    with pytest.raises(MissingHeaderError):
        read_extract_csv(spark, str(tmp_path))


def test_csv_cells_keep_quotes_commas_and_line_breaks(spark, tmp_path):
    headers = [h for h, _ in RAW_HEADERS]
    # A made-up delivery with awkward cells.
    cells = ["K-1", "Female", "0", "Yes", "No", "5", "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
             'Two "year"', "Yes", "Mailed check, paper", "10", " ", "No"]
    line = ",".join('"' + c.replace('"', '""') + '"' for c in cells)
    text = ",".join(headers) + "\n" + line + "\n" + line.replace("Mailed check, paper", "Mailed\ncheck") + "\n"
    (tmp_path / "d.csv").write_text(text)
    rows = sorted(read_extract_csv(spark, str(tmp_path)).collect(), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in rows] == [1, 2]
    assert rows[0]["contract"] == 'Two "year"' and rows[0]["payment_method"] == "Mailed check, paper"
    assert rows[1]["payment_method"] == "Mailed\ncheck" and rows[0]["total_charges"] == " "
