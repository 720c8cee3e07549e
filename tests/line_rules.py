"""Pure-Python reference implementation of input line validation, with synthetic edge-case lines."""

import json
import math
import re
from datetime import date

EDGE_CASE_CSV_LINES = [
    "1,mug,2.5,2025-05-01",
    "1,mug,2.5,2025-05-01",
    ",,,2025-05-01",
    '"","","","2025-05-01"',
    '"7","a, ""b""","1E+2","2024-02-29"',
    '1,"""",1,2025-05-01',
    r"-007, back\slash ,-0.5e-3,0001-01-01",
    r'1,"ends in \",1,2025-05-01',
    "9223372036854775807,\U0001f33f\u2028,0,9999-12-31",
    "-9223372036854775808,null,-0,2025-05-01",
    '1,"' + 'long "" ' * 5000 + '",1,2025-05-01',
    "",
    " ",
    "id,name,value,date",
    "1,mug,2.5",
    "1,mug,2.5,2025-05-01,",
    '1,"cut off',
    '1,mu"g,2.5,2025-05-01',
    '1, "mug",2.5,2025-05-01',
    '1,"mug" ,2.5,2025-05-01',
    *(
        f"{text},mug,1,2025-05-01"
        for text in ("9223372036854775808", "+1", " 1", "1.0", "-", "\u0661", "1L")
    ),
    *(
        f"1,mug,{text},2025-05-01"
        for text in (
            "NaN",
            "Infinity",
            "1e999",
            ".5",
            "5.",
            "01",
            "+1",
            "1d",
            "1 ",
            '"1,2"',
        )
    ),
    *(
        f"1,mug,1,{text}"
        for text in (
            "",
            "2025-5-1",
            "2025-02-29",
            "0000-01-01",
            "2025-05-01 ",
            "2025-05-01\u0085",
        )
    ),
]

_DATE = '"date": "2025-05-01"'
EDGE_CASE_JSON_LINES = [
    '{"id": 1, "name": "mug", "value": 2.5, "date": "2025-05-01"}',
    '{"id": null, "name": null, "value": null, "date": "2025-05-01"}',
    r' {"\u0069d": -0, "name": " \u00e9\n\"\/\ud83c\udf3f ", "date": "2025-05-0\u0031"}'
    + "\t",
    *(
        f"{{{member}, {_DATE}}}"
        for member in (
            '"name": ""',
            '"ID": "x"',
            '"other": {"id": [1, {"a": 1, "a": 2}]}',
        )
    ),
    *(
        f"{{{member}, {_DATE}}}"
        for member in (
            '"id": "x", "id": 2',
            '"id": 2, "id": "x"',
            '"id": 2, "id": null',
        )
    ),
    *(
        f"{{{member}, {_DATE}}}"
        for member in (
            '"date": 5',
            '"fault": 1',
            '"other": NaN',
            '"other": [1,]',
            "id: 1",
        )
    ),
    *(
        f"{{{member}, {_DATE}}}"
        for member in (
            '"name": {"a": 1, "a": 2}, "name": "x"',
            f'"value": 0.{"3" * 1200}',
        )
    ),
    *(
        f'{{"id": {text}, {_DATE}}}'
        for text in (
            2**63 - 1,
            -(2**63),
            2**63,
            "1.0",
            "1e2",
            '"1"',
            "01",
            "true",
            "[1]",
        )
    ),
    *(
        f'{{"value": {text}, {_DATE}}}'
        for text in (3, 10**50, "1e-400", "0.100000000000000005551115123", "-1E+2")
    ),
    *(
        f'{{"value": {text}, {_DATE}}}'
        for text in ("1e999", "NaN", "-Infinity", ".5", "1.", "+1")
    ),
    *(f'{{"value": "{text}", {_DATE}}}' for text in ("NaN", "1.5", "")),
    *(
        f'{{"name": {text}, {_DATE}}}'
        for text in ("5", "false", "{}", "'mug'", r'"\x"', '"raw\ttab"', r'"\u12"')
    ),
    *(
        f'{{"date": {text}}}'
        for text in (
            "null",
            "20250501",
            '"2025-5-1"',
            '"2025-02-29"',
            r'"2025-05-01\n"',
        )
    ),
    *(
        f"{{{_DATE}}}{tail}"
        for tail in (
            "",
            " x",
            ",",
            "}",
            "]",
            "]}",
            f"{{{_DATE}}}",
            f",{{{_DATE}}}",
            " // note",
        )
    ),
    *(
        "",
        " ",
        "null",
        "{}",
        "5",
        '"text"',
        f"[{{{_DATE}}}]",
        f"{{{_DATE},}}",
        f"{{{_DATE}",
        f'{{{_DATE}, "a": [1',
    ),
]


def expected_line(file_name: str, line_no: int, raw_line: str) -> tuple:
    """Return the expected parse result: file name, line number, validity flag and the four record fields."""
    try:
        record = (
            _parse_csv_record(raw_line)
            if file_name.endswith(".csv")
            else _parse_json_record(raw_line)
        )
        return file_name, line_no, True, *_validate_record(*record)
    except (ValueError, OverflowError):
        return file_name, line_no, False, None, None, None, None


def _parse_csv_record(line: str) -> tuple:
    cells, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += character
    record_id, name, value, date_str = map(_parse_csv_cell, cells)
    _require(record_id is None or re.fullmatch(r"-?[0-9]+", record_id))
    _require(value is None or (value == value.strip() and value != "null"))
    return (
        record_id and int(record_id),
        name,
        value and _parse_strict_json(value),
        date_str,
    )


def _parse_csv_cell(cell: str) -> str | None:
    if '"' in cell:
        _require(
            len(cell) >= 2
            and cell[0] == cell[-1] == '"'
            and '"' not in cell[1:-1].replace('""', "")
        )
        cell = cell[1:-1].replace('""', '"')
    return cell or None


def _parse_json_record(line: str) -> tuple:
    record = _parse_strict_json(line)
    _require(isinstance(record, dict))
    return tuple(record.get(name) for name in ("id", "name", "value", "date"))


def _parse_strict_json(text: str):
    return json.loads(text, parse_constant=lambda _: _require(False))


def _validate_record(record_id, name, value, date_str) -> tuple:
    _require(
        record_id is None or (type(record_id) is int and -(2**63) <= record_id < 2**63)
    )
    _require(name is None or type(name) is str)
    _require(value is None or (type(value) in (int, float) and math.isfinite(value)))
    _require(
        type(date_str) is str and date.fromisoformat(date_str).isoformat() == date_str
    )
    return record_id, name, None if value is None else float(value), date_str


def _require(condition) -> None:
    if not condition:
        raise ValueError("rejected")
