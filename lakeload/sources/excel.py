"""Read one named sheet from many ``.xlsx`` workbooks, every cell as text.

Spark has no spreadsheet source, so workbooks are read with the
``binaryFile`` source and decoded on the executors, one workbook per task:
a workbook is a zip archive that cannot be split, so parallelism comes from
the number of files.  The decoder below uses only the standard library
(``zipfile`` and streaming ``xml.etree`` parsing), so any executor with this
package on its path can run it.

Decoding follows the Office Open XML layout: the sheet is found by name
through the workbook's relationships; cells are placed by their reference,
since empty cells are left out of the file; shared, inline and rich-text
strings are resolved; numbers and booleans come as their stored text.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from itertools import accumulate
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# XML name spaces of spreadsheet parts.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

# The decoder ships to executors by value, so they need only the standard
# library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SheetNotFound(KeyError):
    """The workbook has no sheet of the requested name."""


class HeaderMissing(KeyError):
    """A requested header is not in the sheet's header row."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(letters: str) -> int:
    """0-based column of a reference's letters: A is 0, Z 25, AA 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    names = []
    for s in workbook.iter(_q("sheet")):
        names.append(s.get("name"))
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{DOC_REL_NS}}}id")
    if rel_id is None:
        raise SheetNotFound(f"no sheet {sheet!r} (sheets: {names})")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise SheetNotFound(f"sheet {sheet!r} has no part")


#: Characters that XML can't hold or would change are written by their code, as in ``_x000D_``.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _text_of(si: ET.Element) -> str:
    """Text of a shared or inline string: plain, or the runs of rich text (not phonetic hints)."""
    parts = []
    for child in si:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag == _q("si"):
                out.append(_text_of(el))
                el.clear()
    return out


def iter_sheet_rows(data: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for each row of ``sheet`` that has cells."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        part = _sheet_part(z, sheet)
        strings = _shared_strings(z)
        with z.open(part) as fh:
            next_row = 1
            for _, el in ET.iterparse(fh, events=("end",)):
                if el.tag != _q("row"):
                    continue
                r = el.get("r")
                row_num = int(r) if r else next_row
                next_row = row_num + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in el.iter(_q("c")):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = column_index(m.group(1)) if m else next_col
                    next_col = col + 1
                    kind = c.get("t")
                    if kind == "inlineStr":
                        is_el = c.find(_q("is"))
                        value = _text_of(is_el) if is_el is not None else None
                    else:
                        v = c.find(_q("v"))
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = strings[int(value)]
                    if value is not None and value != "":
                        cells[col] = value
                el.clear()
                if cells:
                    yield row_num, cells


def decode_workbook(data: bytes, sheet: str, headers: Sequence[str]) -> tuple[list[int], list[list[str | None]]]:
    """Rows of one workbook's sheet below its header row, bound to ``headers`` by name."""
    rows = iter_sheet_rows(data, sheet)
    first = next(rows, None)
    if first is None:
        return [], [[] for _ in headers]
    _, header_cells = first
    by_name = {text: col for col, text in header_cells.items()}
    missing = [h for h in headers if h not in by_name]
    if missing:
        raise HeaderMissing(f"sheet {sheet!r} lacks headers {missing}")
    cols = [by_name[h] for h in headers]
    nums: list[int] = []
    values: list[list[str | None]] = [[] for _ in headers]
    for row_num, cells in rows:
        nums.append(row_num)
        for i, col in enumerate(cols):
            values[i].append(cells.get(col))
    return nums, values


def decode_workbooks(
    files: DataFrame, sheet: str, headers: Sequence[str], max_tasks: int | None = None
) -> DataFrame:
    """Decode workbook files (``path``, ``content`` rows) into sheet rows, one task per file.

    ``max_tasks`` caps the number of tasks for very many small workbooks;
    each task then decodes several files, one after another.
    """
    names = list(headers)
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("row_num", T.IntegerType())]
        + [T.StructField(h, T.StringType()) for h in names]
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    nums, values = decode_workbook(bytes(content), sheet, names)
                except (SheetNotFound, HeaderMissing) as e:
                    raise type(e)(f"{file_path}: {e}") from None
                frame = {"path": [file_path] * len(nums), "row_num": nums}
                frame.update({h: v for h, v in zip(names, values)})
                yield pd.DataFrame(frame, columns=["path", "row_num", *names])

    # Every file goes to a task by its number, since a hash of its path could give one task several.
    part = F.spark_partition_id()
    counts = dict(files.select(part.alias("part")).groupBy("part").count().collect())  # a row for each input partition
    n_files = sum(counts.values())
    tasks = max(1, n_files if max_tasks is None else min(n_files, max_tasks))
    before = list(accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0))
    in_part = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    task = ((F.get(F.array(*map(F.lit, before)), part) + in_part) % tasks).cast("int")
    placed = files.select("path", "content", task.alias("_task")).repartitionById(tasks, F.col("_task"))
    return placed.drop("_task").mapInPandas(decode, schema)


def read_excel(
    spark: SparkSession,
    path: str,
    sheet: str,
    headers: Sequence[str],
    recursive: bool = True,
    glob: str = "*.xlsx",
    max_tasks: int | None = None,
) -> DataFrame:
    """Rows of ``sheet`` from every workbook under ``path``: ``path`` of the file,
    ``row_num``, then one text column per header (named by the header text).

    The first row of the sheet is the header.  A workbook without the sheet,
    or without one of ``headers``, fails the job; so does a missing ``path``.
    Listing the files reads no content; the content is read once, by the
    task that decodes it.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return decode_workbooks(reader.load(path), sheet, headers, max_tasks)
