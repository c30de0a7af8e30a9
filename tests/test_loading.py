"""Versioned subscribers table, the load job, and workbook parsing."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from churnkit.operators.load import DuplicateNewKeyError, append_new_accounts, insert_if_absent, numbered
from churnkit.operators.conform import conform_extract
from churnkit.plans.loading import adopt_table, seed_subscribers
from churnkit.sources.schema import RAW_HEADERS, SUBSCRIBER_COLUMNS
from churnkit.sources.tables import (
    committed_versions,
    create_subscribers_table,
    read_table,
    read_version,
    write_version,
)
from churnkit.sources.workbooks import UnreadableWorkbookError, number_text, parse_workbooks

# Extract rows in these tests are made up for the tests.
RAW_SCHEMA = "file_name string, row_no int, extracted_at timestamp_ntz, received_at timestamp_ntz, " + ", ".join(
    f"{c} string" for _, c in RAW_HEADERS
)


def raw_row(file_name, row_no, key, tenure="5", monthly="10.0", contract="One year", received=dt.datetime(2025, 1, 1)):
    cells = {c: "No" for _, c in RAW_HEADERS}
    cells.update(customerid=key, tenure_months=tenure, monthly_charges=monthly, total_charges="50", contract=contract,
                 senior_citizen="0", gender="Female", churn_label="No")
    return (file_name, row_no, received, received) + tuple(cells[c] for _, c in RAW_HEADERS)


def stored_table(spark, keys):
    rows = [tuple([i, k] + [None] * (len(SUBSCRIBER_COLUMNS) - 2)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(SUBSCRIBER_COLUMNS, ["bigint", "string"] + ["string"] * (len(SUBSCRIBER_COLUMNS) - 2))
    ))
    return df


def test_create_only_when_absent(spark):
    location = tempfile.mkdtemp(prefix="subs-")
    first = create_subscribers_table(spark, location)
    assert first.count() == 0 and first.columns == SUBSCRIBER_COLUMNS
    assert dict(first.dtypes)["created_at"] == "timestamp_ntz"
    write_version(stored_table(spark, ["A"]).select([F.col(c) for c in SUBSCRIBER_COLUMNS]), location)
    again = create_subscribers_table(spark, location)
    assert [r["customer_id"] for r in again.collect()] == ["A"]


def test_failed_write_keeps_previous_version(spark):
    location = tempfile.mkdtemp(prefix="subs-")
    write_version(spark.range(3), location)
    broken = spark.range(3).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        write_version(broken, location)
    assert committed_versions(spark, location) == [1]
    assert read_version(spark, location).count() == 3


def test_stored_rows_win_and_new_keys_insert_once(spark):
    stored = stored_table(spark, ["A"])
    raw = spark.createDataFrame(
        [raw_row("f1", 1, "A", tenure="70"), raw_row("f1", 2, "B"), raw_row("f2", 1, "b"), raw_row("f2", 2, " B ")],
        RAW_SCHEMA,
    )
    inserted = insert_if_absent(conform_extract(raw), stored)
    assert sorted(r["customer_id"] for r in inserted.collect()) == [" B ", "B", "b"]
    table = append_new_accounts(conform_extract(raw), stored, dt.datetime(2026, 1, 1), "first")
    assert table.count() == 4
    assert table.where(F.col("customer_id") == "A").first()["tenure"] is None


def test_duplicate_new_key_fails_before_writing(spark):
    location = tempfile.mkdtemp(prefix="subs-")
    adopt_table(spark, stored_table(spark, ["A"]), location)
    raw = spark.createDataFrame([raw_row("f1", 1, "N"), raw_row("f1", 2, "N", tenure="9")], RAW_SCHEMA)
    with pytest.raises(DuplicateNewKeyError):
        seed_subscribers(spark, raw, location, location + "-q", dt.datetime(2026, 1, 1), "error")
    assert committed_versions(spark, location) == [0]


def test_first_mode_keeps_earliest_and_second_load_inserts_nothing(spark):
    location = tempfile.mkdtemp(prefix="subs-")
    adopt_table(spark, stored_table(spark, ["A"]), location)
    raw = spark.createDataFrame(
        [
            raw_row("f2", 1, "N", tenure="9", received=dt.datetime(2025, 2, 1)),
            raw_row("f1", 3, "N", tenure="7", received=dt.datetime(2025, 1, 1)),
            raw_row("f1", 4, None),
        ],
        RAW_SCHEMA,
    )
    first = seed_subscribers(spark, raw, location, location + "-q", dt.datetime(2026, 1, 1), "first")
    assert (first.inserted, first.rejected) == (1, 1)
    table = read_version(spark, location)
    assert table.where(F.col("customer_id") == "N").first()["tenure"] == 7
    assert table.where(F.col("customer_id") == "N").first()["created_at"] == dt.datetime(2026, 1, 1)
    assert table.select("id").distinct().count() == table.count()
    second = seed_subscribers(spark, raw, location, location + "-q", dt.datetime(2026, 2, 1), "first")
    assert second.inserted == 0
    assert read_version(spark, location).count() == 2


def make_workbook(rows, shared=False) -> bytes:
    """A minimal workbook: first sheet with the given cell rows; strings inline or shared."""
    strings: list[str] = []

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value!r}</v></c>'
        if shared:
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'

    def col(i):
        name = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            name = chr(65 + r) + name
        return name

    body = "".join(
        f'<row r="{n + 1}">' + "".join(cell(f"{col(i)}{n + 1}", v) for i, v in enumerate(row)) + "</row>"
        for n, row in enumerate(rows)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def test_number_text():
    assert [number_text(v) for v in (30.0, 64.28, 1000.0, 0.1 + 0.2, -5.0)] == ["30", "64.28", "1000", "0.30000000000000004", "-5"]


@pytest.mark.parametrize("shared", [False, True])
def test_workbook_rows(spark, shared):
    # The account row below is made up for the test.
    headers = ["Zip Code"] + [h for h, _ in reversed(RAW_HEADERS)] + ["Count"]
    data = ["90001"] + [None] * len(RAW_HEADERS) + [1]
    data[headers.index("CustomerID")] = " 7590-VHVEG "
    data[headers.index("Tenure Months")] = 12
    data[headers.index("Monthly Charges")] = 64.28
    data[headers.index("Contract")] = "Month‑to‑month"
    content = make_workbook([headers, data, [None] * len(headers)], shared=shared)
    files = spark.createDataFrame([("w.xlsx", dt.datetime(2026, 1, 1), bytearray(content))],
                                  "file_name string, received_at timestamp, content binary")
    rows = parse_workbooks(files).collect()
    assert len(rows) == 2
    first = rows[0] if rows[0]["row_no"] == 1 else rows[1]
    assert (first["customerid"], first["tenure_months"], first["monthly_charges"], first["contract"]) == (
        " 7590-VHVEG ", "12", "64.28", "Month‑to‑month")
    assert first["gender"] is None


def test_unreadable_workbook_fails(spark):
    files = spark.createDataFrame([("bad.xlsx", dt.datetime(2026, 1, 1), bytearray(b"not a zip"))],
                                  "file_name string, received_at timestamp, content binary")
    with pytest.raises(Exception, match="bad.xlsx"):
        parse_workbooks(files).collect()


def test_missing_header_fails(spark):
    content = make_workbook([["CustomerID", "Gender"], ["a", "b"]])
    files = spark.createDataFrame([("short.xlsx", dt.datetime(2026, 1, 1), bytearray(content))],
                                  "file_name string, received_at timestamp, content binary")
    with pytest.raises(Exception, match="lacks headers"):
        parse_workbooks(files).collect()


def test_given_workbooks_parse(spark, small):
    table = read_table(spark, small, "extract_workbooks")
    rows = parse_workbooks(table)
    expected = 0
    for r in table.select("content").collect():
        sheet = zipfile.ZipFile(io.BytesIO(r["content"])).read("xl/worksheets/sheet1.xml").decode()
        expected += sheet.count("<row ") - 1
    assert rows.count() == expected
    assert rows.groupBy("file_name", "row_no").count().where("count > 1").count() == 0
    assert issubclass(UnreadableWorkbookError, ValueError)


def test_broadcast_key_lookup_matches_join(spark, small):
    extract = read_table(spark, small, "subscriber_extract")
    stored = read_table(spark, small, "subscribers")
    conformed = conform_extract(extract)
    joined = sorted(r["customer_id"] for r in insert_if_absent(conformed, stored).collect())
    looked_up = sorted(r["customer_id"] for r in insert_if_absent(conformed, stored, broadcast_keys_below=10**6).collect())
    above_limit = sorted(r["customer_id"] for r in insert_if_absent(conformed, stored, broadcast_keys_below=1).collect())
    assert joined == looked_up == above_limit


def test_parquet_deliveries_read_as_text(spark, tiny, tmp_path):
    from churnkit.sources.extract_csv import MissingHeaderError, read_extract_parquet

    extract = read_table(spark, tiny, "subscriber_extract")
    extract.write.parquet(str(tmp_path / "deliveries"))
    got = read_extract_parquet(spark, str(tmp_path / "deliveries"))
    assert got.count() == extract.count()
    assert all(t == "string" for c, t in got.dtypes if c not in ("row_no", "extracted_at", "received_at"))
    extract.drop("churn_label").write.parquet(str(tmp_path / "short"))
    with pytest.raises(MissingHeaderError):
        read_extract_parquet(spark, str(tmp_path / "short"))


def test_workbook_folder_reads_every_file(spark, small, tmp_path):
    from churnkit.sources.workbooks import read_workbook_folder

    table = read_table(spark, small, "extract_workbooks")
    for r in table.select("file_name", "content").collect():
        (tmp_path / r["file_name"]).write_bytes(bytes(r["content"]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    from_folder = read_workbook_folder(spark, str(tmp_path)).drop("received_at")
    from_table = parse_workbooks(table).drop("received_at")
    assert sorted(map(tuple, from_folder.collect())) == sorted(map(tuple, from_table.collect()))


def test_new_ids_have_no_gaps(spark):
    rows = spark.range(0, 1000, 1, 7).where("id % 3 = 0 or id > 900").withColumnRenamed("id", "key")
    assert sorted(r["id"] for r in numbered(rows, 51).collect()) == list(range(51, 51 + rows.count()))
    assert numbered(rows.where("false"), 51).count() == 0
