"""The workbook decoder: sheets by name, shared, inline and rich-text strings, sparse cells."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from lakeload.sources.excel import HeaderMissing, SheetNotFound, column_index, decode_workbook, read_excel

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str] | None = None, targets: dict[str, str] | None = None) -> bytes:
    """A workbook built by the test: sheet name -> sheetData XML, listed in the given order."""
    buf = io.BytesIO()
    targets = targets or {}
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}">'
            + "".join(
                f'<Relationship Id="rId{i + 1}" Target="{targets.get(n, f"worksheets/s{i}.xml")}"/>'
                for i, n in enumerate(names)
            )
            + "</Relationships>",
        )
        for i, n in enumerate(names):
            path = targets.get(n, f"worksheets/s{i}.xml")
            path = path.lstrip("/") if path.startswith("/") else "xl/" + path
            z.writestr(path, f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>')
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>")
    return buf.getvalue()


# Sheet rows and cell texts made up for the test.
DATA = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Zip Code</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>01234</v></c></row>'
    '<row r="4"><c r="B4" t="s"><v>3</v></c><c r="C4" t="inlineStr"><is><r><t>12</t></r><r><t>.5</t></r></is></c></row>'
)
SHARED = [
    "<si><t>CustomerID</t></si>",
    "<si><t>Gender</t></si>",
    '<si><t xml:space="preserve">0470-VEAON </t></si>',
    "<si><r><t>Not </t></r><r><t>disclosed</t></r><rPh><t>x</t></rPh></si>",
]


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AG")] == [0, 25, 26, 32]


def test_decodes_named_sheet_after_decoy():
    data = workbook({"Notes": '<row r="1"><c r="A1" t="inlineStr"><is><t>prose</t></is></c></row>', "Telco_Churn": DATA}, SHARED)
    nums, values = decode_workbook(data, "Telco_Churn", ["CustomerID", "Gender", "Zip Code"])
    assert nums == [2, 4]
    assert values == [["0470-VEAON ", None], [None, "Not disclosed"], ["01234", "12.5"]]


def test_sheet_part_found_through_relationships():
    data = workbook({"Telco_Churn": DATA}, SHARED, targets={"Telco_Churn": "/xl/worksheets/odd_name.xml"})
    nums, _ = decode_workbook(data, "Telco_Churn", ["CustomerID"])
    assert nums == [2, 4]


def test_headers_bind_by_name_not_position():
    _, values = decode_workbook(workbook({"S": DATA}, SHARED), "S", ["Zip Code", "CustomerID"])
    assert values[0] == ["01234", "12.5"]


def test_missing_sheet_and_header_fail():
    data = workbook({"Notes": DATA}, SHARED)
    with pytest.raises(SheetNotFound):
        decode_workbook(data, "Telco_Churn", ["CustomerID"])
    with pytest.raises(HeaderMissing):
        decode_workbook(data, "Notes", ["Churn Label"])


def test_read_excel_job_over_nested_folders(spark, tmp_path):
    for day in ("01", "02"):
        folder = tmp_path / "raw" / "2025" / "02" / day
        folder.mkdir(parents=True)
        (folder / f"book{day}.xlsx").write_bytes(workbook({"Notes": "", "Telco_Churn": DATA}, SHARED))
    (tmp_path / "raw" / "readme.txt").write_text("not a workbook")
    rows = read_excel(spark, str(tmp_path / "raw"), "Telco_Churn", ["CustomerID", "Gender"])
    assert rows.columns == ["path", "row_num", "CustomerID", "Gender"]
    got = sorted((r["path"].rsplit("/", 1)[-1], r["row_num"], r["Gender"]) for r in rows.collect())
    assert got == [("book01.xlsx", 2, None), ("book01.xlsx", 4, "Not disclosed"), ("book02.xlsx", 2, None), ("book02.xlsx", 4, "Not disclosed")]


def test_every_workbook_has_a_task_of_its_own(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"book{i}.xlsx").write_bytes(workbook({"Telco_Churn": DATA}, SHARED))
    books = read_excel(spark, str(tmp_path), "Telco_Churn", ["Gender"]).select("path", F.spark_partition_id().alias("task"))
    tasks = books.distinct().collect()
    assert len(tasks) == len({r.path for r in tasks}) == len({r.task for r in tasks}) == 40
    capped = read_excel(spark, str(tmp_path), "Telco_Churn", ["Gender"], max_tasks=7)
    assert capped.select(F.spark_partition_id()).distinct().count() == 7


def test_read_excel_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_excel(spark, str(tmp_path / "absent"), "Telco_Churn", ["CustomerID"]).collect()


def test_read_excel_missing_sheet_fails(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(workbook({"Notes": DATA}, SHARED))
    with pytest.raises(Exception, match="Telco_Churn"):
        read_excel(spark, str(tmp_path), "Telco_Churn", ["CustomerID"]).collect()
