import io
import zipfile

import pytest

from factloom.sources.decoders import FileDecodeError, parse_delimited, parse_workbook


def test_delimited_text_dialect():
    data = ('\ufeffnama,tahun,"jumlah",satuan\r\n'
            ' Jumlah Puskesmas ,2021,25,Unit\r\n'
            '\r\n'
            '"Klinik ""Pratama""",2022,"1,250","baris\nbaru"\n').encode("utf-8")
    header, rows = parse_delimited(data, ",", True, "utf8")
    assert header == ["nama", "tahun", "jumlah", "satuan"]
    assert rows == [["Jumlah Puskesmas", "2021", "25", "Unit"],
                    ['Klinik "Pratama"', "2022", "1,250", "baris\nbaru"]]


def test_headerless_semicolon_latin1():
    data = "Persentasé;2021;5\nb;2022;6\n".encode("latin-1")
    header, rows = parse_delimited(data, ";", False, "latin1")
    assert header == ["0", "1", "2"]
    assert rows[0] == ["Persentasé", "2021", "5"]


def test_short_row_makes_file_unreadable():
    with pytest.raises(FileDecodeError):
        parse_delimited(b"a,b,c\n1,2,3\n4,5\n", ",", True, "utf8")


def test_header_only_file_has_no_rows():
    assert parse_delimited(b"a,b\n", ",", True, "utf-8") == (["a", "b"], [])


def _workbook() -> bytes:
    """A small two-sheet workbook made up for the test."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet1 = (f'<worksheet {ns}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
              '<c r="C1" t="inlineStr"><is><t>jumlah</t></is></c></row>'
              '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>2021</v></c>'
              '<c r="C2"><v>0</v></c></row>'
              '<row r="3"><c r="A3" t="s"><v>3</v></c></row>'
              '<row r="4"></row>'
              '<row r="5"><c r="A5" t="inlineStr"><is><t>Klinik</t></is></c>'
              '<c r="C5"><v>0.30000000000000004</v></c><c r="E5"><v>9</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData></worksheet>'
    shared = (f'<sst {ns}><si><t>nama</t><rPh sb="0" eb="1"><t>reading</t></rPh></si><si><t>tahun</t></si>'
              '<si><r><t>Jumlah </t></r><r><t>Puskesmas</t></r></si><si><t>Posyandu</t></si></sst>')
    workbook = (f'<workbook {ns} {rel}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                '<sheet name="Catatan" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", shared)
    return buf.getvalue()


def test_workbook_first_sheet_only():
    header, rows = parse_workbook(_workbook())
    assert header == ["nama", "tahun", "jumlah"]
    assert rows == [["Jumlah Puskesmas", "2021", "0"], ["Posyandu", "", ""],
                    ["Klinik", "", "0.30000000000000004"]]


def test_bad_workbook_is_reported():
    with pytest.raises(FileDecodeError):
        parse_workbook(b"not a zip")
