"""Check that the bulk worksheet reader matches the XML parser. All cell data is synthetic."""

import random
from xml.etree import ElementTree

import pytest

from tests.binary_files import build_workbook_bytes
from wagepanel.sources import xlsx

SHARED = "<si><t>uno</t></si><si><t/></si><si><t>año</t></si>"
COLUMNS = ["A", "B", "C", "D", "Z", "AA", "AB", "XFC"]
HEADER = "".join(f'<c r="{name}1" t="str"><v>{name}</v></c>' for name in COLUMNS)
STANDARD_CELLS = [
    "/>",
    " />",
    "></c>",
    ' s="3"/>',
    "><v/></c>",
    "><v></v></c>",
    "><v>7</v></c>",
    ' s="12" t="n"><v>-1.5e3</v></c>',
    ' t="b"><v>1</v></c>',
    ' t="s"><v>0</v></c>',
    ' t="s"><v>1</v></c>',
    ' s="1" t="s"><v>2</v></c>',
    ' t="s"/>',
    ' t="e"><f>1/0</f><v>#DIV/0!</v></c>',
    ' t="str"><f>"a"&amp;"b"</f><v>ab</v></c>',
    '><f t="shared" si="0"/><v>2</v></c>',
    "><f>A1</f></c>",
    ' t="inlineStr" />',
    ' t="inlineStr"></c>',
    ' t="inlineStr"><is><t></t></is></c>',
    ' t="inlineStr"><is><t xml:space="preserve"> ñ &lt;&#13;\r\n✓ </t></is></c>',
]
EDGE_CASE_ROWS = [
    "<!-- " + "<row><c><v>1</v></c></row>" * 200 + " -->",
    "<row><c><v><![CDATA[" + "<row><c><v>1</v></c></row>" * 200 + "]]></v></c></row>",
    '<row><c t="inlineStr"><is><r><t>in </t></r><r><t>runs</t></r></is></c></row>',
    "<row><c t='s' r='B9'><v>2</v></c><c><v>a > b</v></c></row>",
    "<row></row>" * 400,
]


def generate_standard_rows(count, seed=0):
    rng = random.Random(seed)

    def generate_cell(column):
        return "<c" + rng.choice(["", f' r="{column}2"']) + rng.choice(STANDARD_CELLS)

    def generate_row():
        cells = "".join(
            generate_cell(column) for column in COLUMNS if rng.random() < 0.8
        )
        return (
            rng.choice(["<row>", '\n<row r="2" spans="1:8">', "<row/><row>"])
            + cells
            + "</row>"
        )

    return "".join(generate_row() for _ in range(count))


def read(rows_xml):
    content = build_workbook_bytes(f"<row>{HEADER}</row>{rows_xml}", SHARED)
    batches = xlsx.read_columns(content, lambda header: range(len(header)))
    return [
        row
        for columns in batches
        for row in zip(*(column.to_pylist() for column in columns))
    ]


@pytest.mark.parametrize(
    "unusual", ["", *EDGE_CASE_ROWS], ids=range(len(EDGE_CASE_ROWS) + 1)
)
def test_bulk_reader_matches_xml_parser(monkeypatch, unusual):
    monkeypatch.setattr(xlsx, "_BYTES_PER_PIECE", 1500)
    rows_xml = (
        generate_standard_rows(300)
        + unusual
        + generate_standard_rows(300, seed=1)
        + "<row><c/></row>" * 300
    )
    actual = read(rows_xml)
    monkeypatch.setattr(xlsx, "plain_columns", lambda *_: None)
    assert len(actual) > 600 and actual == read(rows_xml)


def test_standard_cells_are_parsed_in_bulk(monkeypatch):
    calls, parse_value = [], xlsx._value
    monkeypatch.setattr(
        xlsx, "_value", lambda *args: calls.append(1) or parse_value(*args)
    )
    assert (
        read(generate_standard_rows(5000) + "<row><c><v>1</v></c></row>")[-1][0] == "1"
    )
    assert len(calls) < 1000


@pytest.mark.parametrize("damage", ["<c><v>1</c>", "<c><v>&</v></c>", "<row>"])
def test_malformed_xml_mid_sheet_raises_parse_error(damage):
    with pytest.raises(ElementTree.ParseError):
        read(
            generate_standard_rows(500)
            + f"<row>{damage}</row>"
            + generate_standard_rows(500)
        )
