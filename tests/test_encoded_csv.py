"""CSV exports in undeclared encodings. All rows are made up for the tests."""

import pytest

from pubrecon.operators.conform import MissingColumnsError
from pubrecon.sources.encoded_csv import decoded_text, read_encoded_csv

HEADERS = {"Authors": "authors", "Year": "year"}


def test_encodings_told_from_bytes():
    text = "Müller – “naïve”"
    assert decoded_text(text.encode("utf-8-sig")) == ("utf-8-mark", text)
    assert decoded_text(b"\xff\xfe" + text.encode("utf-16-le")) == ("utf-16", text)
    assert decoded_text(b"\xfe\xff" + text.encode("utf-16-be")) == ("utf-16", text)
    assert decoded_text(text.encode()) == ("utf-8", text)
    assert decoded_text(text.encode("cp1252")) == ("windows-1252", text)
    assert decoded_text(b"") == ("utf-8", "")
    assert decoded_text(b"\xe9\x81") == ("windows-1252", "é\x81")  # an unassigned byte loses nothing


def test_cells_survive(spark, tmp_path):
    quoted = 'Authors,Year,More\r\n"Žák, ""J""\r\n 2nd line ",2019,x\r\n,2020.0,\r\n\r\nshort\r\n'
    (tmp_path / "a.csv").write_bytes(quoted.encode("utf-8-sig"))
    (tmp_path / "b.csv").write_bytes("Year,Authors\n2021,Peña\n".encode("cp1252"))
    (tmp_path / "no rows.csv").write_bytes("Year,Authors\n".encode("utf-16"))
    (tmp_path / "long.csv").write_bytes(f"Year,Authors\n,{'é' * 200_000}\n".encode())
    rows = read_encoded_csv(spark, str(tmp_path / "*.csv"), HEADERS, {"year"}, str(tmp_path / "decoded")).collect()
    found = sorted((r.path.rsplit("/", 1)[1], r.encoding, r.row_num, r.authors, r.year) for r in rows)
    assert found == [
        ("a.csv", "utf-8-mark", 1, 'Žák, "J"\r\n 2nd line ', 2019),
        ("a.csv", "utf-8-mark", 2, "", 2020),
        ("a.csv", "utf-8-mark", 3, "short", None),
        ("b.csv", "windows-1252", 1, "Peña", 2021),
        ("long.csv", "utf-8", 1, "é" * 200_000, None),
    ]


def test_missing_header_is_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Authors\nsomebody\n")
    with pytest.raises(MissingColumnsError, match="Year"):
        read_encoded_csv(spark, str(tmp_path / "a.csv"), HEADERS, {"year"}, str(tmp_path / "decoded"))
