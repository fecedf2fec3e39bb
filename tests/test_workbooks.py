import io
import zipfile
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tagflow import schemas, xlsx
from tagflow.jobs import workbooks as jobs
from tagflow.operators.sheets import LookupSheet, SheetMerge
from tagflow.sinks.tables import read_latest_version
from tagflow.sinks.workbooks import write_sheet_workbooks, write_workbooks
from tagflow.sources.workbooks import MISSING_SHEET, scan_workbooks
from tagflow.storage import Folder
from tests.helpers import EDGE_CASE_STRINGS, assert_rows_equal, collect_rows, table

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Mimics a workbook saved by a spreadsheet application, with shared strings, styles and a formula.
EXTERNAL_WORKBOOK_PARTS = {
    "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">
        <sheets><sheet name="Line 1" sheetId="4" r:id="rId9"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships>
        <Relationship Id="rId9" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/one.xml"/>
        <Relationship Id="rId2" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
        <Relationship Id="rId3" Type="{RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {MAIN_XMLNS}><si><t>Count</t></si>
        <si><r><t>Checked </t></r><r><t>on</t></r><rPh><t>sound</t></rPh></si></sst>""",
    "xl/styles.xml": f"""<styleSheet {MAIN_XMLNS}>
        <numFmts><numFmt numFmtId="164" formatCode="0.0 &quot;mm&quot;"/>
        <numFmt numFmtId="165" formatCode="dd.mm.yyyy"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
        </styleSheet>""",
    "xl/worksheets/one.xml": f"""<worksheet {MAIN_XMLNS}><sheetData>
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>
        <row><c s="1"><f>1+2</f><v>3.0</v></c><c t="b"><v>1</v></c><c s="2"><v>45292</v></c></row>
        <row r="9"><c r="A9" s="1"/></row></sheetData></worksheet>""",
}
LOOKUP_ROWS = [
    ["Type:", "name"],
    ["PUMP", "speed"],
    ["PUMP", "current"],
    ["VALVE", "position"],
    [None, "unknown"],
]


def save(path, sheets):
    path.parent.mkdir(exist_ok=True)
    with path.open("wb") as file:
        xlsx.write_workbook(
            file, [(name, enumerate(rows, 1)) for name, rows in sheets.items()]
        )


def write_workbook_parts(path, parts):
    with zipfile.ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)


def load(path):
    with path.open("rb") as file:
        reader = xlsx.WorkbookReader(file)
        return {
            name: [cells for _, cells in reader.rows(name)]
            for name in reader.sheet_names
        }


@given(
    st.lists(
        st.none() | st.text() | st.sampled_from([*EDGE_CASE_STRINGS, "1.0", "007"]),
        max_size=30,
    )
)
def test_cell_values_round_trip(cells):
    buffer = io.BytesIO()
    xlsx.write_workbook(buffer, [('A & <"b">', [(7, [*cells, "last"])])])
    assert list(xlsx.WorkbookReader(buffer).rows('A & <"b">')) == [
        (7, [*cells, "last"])
    ]


def test_exceeding_xlsx_row_limit_raises_instead_of_truncating():
    with pytest.raises(ValueError, match="at most"):
        xlsx.write_workbook(
            io.BytesIO(), [("s", enumerate([[]] * (xlsx.MAX_ROWS + 1), 1))]
        )


@pytest.mark.usefixtures("slice_small_keys")
def test_oversized_sheet_is_split_across_workbooks(spark, tmp_path):
    headers = table(
        spark,
        "workbook string, sheet string, header array<string>",
        [("w", "s", ["n"])],
    )
    rows = table(
        spark, schemas.SHEET_ROWS, [("w", "s", n, [str(n)]) for n in range(25)]
    )
    with pytest.raises(ValueError, match="over 10 rows"):
        write_sheet_workbooks(headers, rows, ["row_no"], str(tmp_path), 10, False)
    manifest = write_sheet_workbooks(
        headers, rows, ["row_no"], str(tmp_path), rows_per_workbook=10
    )
    expected_files = [
        ("w/s.xlsx", 10, 0),
        ("w/s [2].xlsx", 10, 10),
        ("w/s [3].xlsx", 5, 20),
    ]
    assert_rows_equal(manifest.drop("workbook", "sheet"), expected_files)
    for name, count, offset in expected_files:
        assert load(tmp_path / name) == {
            "s": [["n"], *([str(offset + n)] for n in range(count))]
        }


def test_reads_shared_strings_formulas_and_dates(spark, tmp_path):
    write_workbook_parts(tmp_path / "made.xlsx", EXTERNAL_WORKBOOK_PARTS)
    assert load(tmp_path / "made.xlsx") == {
        "Line 1": [
            ["Count", None, "Checked on"],
            ["3.0", "TRUE", "2024-01-01 00:00:00"],
        ]
    }
    columns = {
        "n": ("Count", "int"),
        "day": ("Checked on", "date"),
        "absent": ("Other", "double"),
    }
    typed_df = jobs.load_sheet(spark, str(tmp_path), "Line 1", columns)
    assert_rows_equal(typed_df, [("made.xlsx", 3, 3, date(2024, 1, 1), None)])


def test_reports_corrupt_workbooks_and_missing_sheets(spark, tmp_path):
    # The corruption in these files is synthetic.
    truncated_parts = EXTERNAL_WORKBOOK_PARTS | {
        "xl/worksheets/one.xml": EXTERNAL_WORKBOOK_PARTS["xl/worksheets/one.xml"][:-30]
    }
    write_workbook_parts(tmp_path / "cut.xlsx", truncated_parts)
    (tmp_path / "text.xlsx").write_text("no zip file")
    (tmp_path / "empty.xlsx").touch()
    (tmp_path / "old.xls").write_text("another format")
    (tmp_path / "~$good.xlsx").write_text("lock")
    save(tmp_path / "good.xlsx", {"Other": [["x"]], "Line 1": [["y"]]})
    save(tmp_path / "other.xlsx", {"line 1": [["z"]]})
    result = scan_workbooks(spark, str(tmp_path), "Line 1")
    assert_rows_equal(result.rows, [("good.xlsx", "Line 1", 1, ["y"])])
    assert {
        name: problem.split(":")[0] for name, problem in collect_rows(result.problems)
    } == {
        "cut.xlsx": "unreadable",
        "text.xlsx": "unreadable",
        "empty.xlsx": "unreadable",
        "old.xls": "unreadable",
        "other.xlsx": MISSING_SHEET,
    }


def test_workbook_merge_writes_one_workbook_per_accepted_sheet(spark, tmp_path):
    line_1 = [
        ["name", "Block type", "Use flag"],
        ["p1", "PUMP", "1", "beyond"],
        ["p2", "PUMP", "0"],
    ]
    line_1 += [
        ["v1", "VALVE", "1.00"],
        ["x1", "OTHER", "1"],
        ["n1", "", "1"],
        ["short"],
    ]
    line_2 = [["Use flag", "Block type", "area"], ["0", "PUMP", "north"]]
    save(
        tmp_path / "in/plant.xlsx",
        {"Line 1": line_1, "../2": line_2, "Notes": [["Use flag"]]},
    )
    save(tmp_path / "lookup.xlsx", {"Cover": [["x"]], "Signals": LOOKUP_ROWS})
    manifest = jobs.workbook_merge(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/lookup.xlsx",
        "Signals",
        f"{tmp_path}/out",
        flag_column="Use flag",
        key_column="Block type",
        lookup_key="Type:",
        report_folder=str(tmp_path),
    )
    expected_files = [("plant/Line 1.xlsx", 4), ("plant/%2E.%2F2.xlsx", 0)]
    assert_rows_equal(manifest.select("file_name", "row_count"), expected_files)
    assert load(tmp_path / "out/plant/Line 1.xlsx")["Line 1"] == [
        ["name_x", "Block type", "Use flag", "Type:", "name_y"],
        ["p1", "PUMP", "1", "PUMP", "speed"],
        ["p1", "PUMP", "1", "PUMP", "current"],
        ["v1", "VALVE", "1.00", "VALVE", "position"],
        ["n1", "", "1", None, "unknown"],
    ]
    assert load(tmp_path / "out/plant/%2E.%2F2.xlsx") == {
        "../2": [[*line_2[0], "Type:", "name"]]
    }
    assert_rows_equal(
        read_latest_version(spark, f"{tmp_path}/rejected_sheets"),
        [("plant.xlsx", "Notes", ["Use flag"])],
    )


def test_workbook_merge_runs_bounded_number_of_spark_jobs(spark, tmp_path):
    save(tmp_path / "plant.xlsx", {"Line 1": [["kind", "flag"], ["PUMP", "1"]]})
    save(tmp_path / "lookup.xlsx", {"Signals": LOOKUP_ROWS})
    args = (
        f"{tmp_path}/plant.xlsx",
        f"{tmp_path}/lookup.xlsx",
        "Signals",
        f"{tmp_path}/out",
    )
    columns = {"flag_column": "flag", "key_column": "kind", "lookup_key": "Type:"}
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    jobs.workbook_merge(spark, *args, **columns, report_folder=str(tmp_path))
    assert 0 < len(set(tracker.getJobIdsForGroup()) - job_ids_before) <= 20


def test_empty_input_writes_no_workbooks(spark, tmp_path):
    rows = table(spark, schemas.SHEET_ROWS, [])
    headers = rows.withColumnRenamed("cells", "header")
    assert_rows_equal(
        write_sheet_workbooks(headers, rows, ["row_no"], str(tmp_path)), []
    )


def test_sheet_merge_uses_first_duplicate_header_and_keeps_unnamed_columns(spark):
    lookup_df = table(
        spark,
        schemas.SHEET_ROWS,
        [("w", "s", n, row) for n, row in enumerate(LOOKUP_ROWS)],
    )
    rows = [
        ["flag", None, "name", "flag", "name"],
        ["1", "x", "PUMP", "0"],
        ["0", "x", "PUMP", "1"],
    ]
    sheets_df = table(
        spark,
        schemas.SHEET_ROWS,
        [("w", "s", 5 * n, row) for n, row in enumerate(rows)],
    )
    expected_header = ["flag", None, "name_x", "flag", "name_x", "Type:", "name_y"]
    merge = SheetMerge(LookupSheet.from_sheet(lookup_df, "Type:"), "flag", "name")
    assert_rows_equal(
        merge.layouts(sheets_df), [("w", "s", 2, True, 1, 2, expected_header)]
    )
    with pytest.raises(ValueError, match="exactly one sheet"):
        LookupSheet.from_sheet(lookup_df, "Kind")


def test_allow_list_upsert_is_idempotent_and_never_deletes_tags(spark, tmp_path):
    allow_list_df = table(
        spark, "tag string", [("old",), ("both",), ("both",), (None,)]
    )
    proposals_df = table(
        spark, "tag string, unit string", [("both", "kg"), ("new", "m")]
    )
    for _ in range(2):
        merged_df = jobs.upsert_allow_list(allow_list_df, proposals_df, str(tmp_path))
        assert_rows_equal(
            merged_df,
            [("old", "kept", None), ("both", "confirmed", "kg"), ("new", "added", "m")],
        )
    final_df = jobs.upsert_allow_list(
        allow_list_df.limit(0), proposals_df.limit(0), str(tmp_path)
    )
    assert_rows_equal(
        final_df.drop("outcome"), [("old", None), ("both", "kg"), ("new", "m")]
    )


def test_sheets_of_one_workbook_are_rendered_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    class TaskTrackingFolder(Folder):
        def __truediv__(self, name):
            return TaskTrackingFolder(self.filesystem, f"{self.path}/{name}")

        def create(self, name):
            (tmp_path / f"task-{TaskContext.get().taskAttemptId()}").touch()
            return Folder.create(self, name)

    monkeypatch.setattr("tagflow.sinks.workbooks.Folder", TaskTrackingFolder)
    sheets = {
        f"Line {n:02}": [(no, [f"é{n}", str(no)]) for no in (1, 2, 7)]
        for n in range(12)
    }
    rows = [
        ("a.xlsx", name, *row)
        for name, sheet_rows in sheets.items()
        for row in sheet_rows
    ]
    schema = "workbook string, sheet string, row_no long, cells array<string>"
    manifest = write_workbooks(table(spark, schema, rows[::-1]), f"{tmp_path}/out")
    assert_rows_equal(manifest, [("a.xlsx", 36)])
    assert len(list(tmp_path.glob("task-*"))) > 2
    (output_file,) = (tmp_path / "out").iterdir()
    reader = xlsx.WorkbookReader(io.BytesIO(output_file.read_bytes()))
    assert [(name, list(reader.rows(name))) for name in reader.sheet_names] == [
        *sheets.items()
    ]
