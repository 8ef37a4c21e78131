"""The warehouse built from freshly landed sources.

Every name, ID and date below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zipfile
from ordermart.sources.tables import conform_landed

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
# Cell styles: 0 general, 1 a built-in date, 2 a custom date with time, 3 a custom amount in euros ("day" is quoted text).
_STYLES = (f'<styleSheet xmlns="{_MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm:ss"/>'
           '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; a day&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
           '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')


def _workbook(path, rows, from_1904=False):
    """Cells are text, or (number, style)."""
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f'<c s="{v[1]}"><v>{v[0]}</v></c>'
    sheet = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><workbookPr date1904="{int(from_1904)}"/>'
                                       '<sheets><sheet name="Data" sheetId="1" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{_PKG}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", _STYLES)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet}</sheetData></worksheet>')


def test_a_blank_cell_takes_no_value_from_another_column(spark):
    rows = [("a.xlsx", 1, ["id", "state/province", "region"], "1", None, "north", None),
            ("b.xlsx", 1, ["id", "region"], "2", None, "south", None), ("c.xlsx", 1, ["orderid", "id"], "3", "x", None, "4")]
    landed = spark.createDataFrame(rows, "workbook string, sheet_row long, sheet_header array<string>, ID string, "
                                         "`State/Province` string, Region string, OrderID string")
    got = {r.workbook: (r.id, r.state_province, r.load_seq) for r in conform_landed(landed, "wb_customers").collect()}
    assert got == {"a.xlsx": ("1", None, 1), "b.xlsx": ("2", "south", 2), "c.xlsx": ("3", None, 3)}
