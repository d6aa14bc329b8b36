"""Sources over files the tests write themselves, including awkward rows: quoted separators,
empty fields, padded numbers, CRLF line ends, nested and directory members in archives."""

from __future__ import annotations

import io
import os
import zipfile

from quarry.plans import ingest
from quarry.sources.csv import infer_and_cast, infer_schema, read_positional_text, stack_parts_by_position
from quarry.sources.files import file_heads, list_files
from quarry.sources.zips import zip_csv_table, zip_members

HEADER = "Year,Month,Origin,ArrDelay,DepDelay\n"


def _write(path: str, text: str | bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8") if isinstance(text, str) else text)


def test_parts_share_the_sample_schema(spark, tmp_folder):
    # Made-up flight rows with a quoted comma, 'NA', a padded number and an empty field.
    _write(f"{tmp_folder}/parts/p1.csv", HEADER + "2023,1,SAN,12,1\n2023,2,\"S,F\",NA,-\n")
    _write(f"{tmp_folder}/parts/p2.csv", HEADER + "2023,3,OAK, 7,2\n2022,12,SAN,,3\n2023,3,OAK, 7,2\n")
    schema = infer_schema(spark, f"{tmp_folder}/parts/p1.csv")
    assert [f.dataType.simpleString() for f in schema.fields] == ["int", "int", "string", "string", "string"]
    df = ingest.flight_parts(spark, f"{tmp_folder}/parts", f"{tmp_folder}/parts/p1.csv")
    rows = sorted(((r["Origin"], r["ArrDelay"], r["ArrDelayDouble"]) for r in df.collect()), key=repr)
    assert rows == sorted([("OAK", " 7", 7.0), ("OAK", " 7", 7.0), ("S,F", "NA", None), ("SAN", "12", 12.0),
                           ("SAN", None, None)], key=repr)
    assert ingest.count_rows(df, "parts") == 5


def test_stack_relabels_by_position(spark, tmp_folder):
    _write(f"{tmp_folder}/a.csv", HEADER + "2023,1,SAN,1,0\n2023,2,SAN,2,0\n")
    _write(f"{tmp_folder}/b.csv", "y,m,o,d,e\n2022,12,OAK,3,0\n2023,5,OAK,4,0\n")
    stacked = stack_parts_by_position(spark, [f"{tmp_folder}/a.csv", f"{tmp_folder}/b.csv"])
    assert stacked.columns == ["Year", "Month", "Origin", "ArrDelay", "DepDelay"] and stacked.count() == 4
    sums = {r["Year"]: r["Month"] for r in ingest.stacked_year_month_sum(
        spark, [f"{tmp_folder}/a.csv", f"{tmp_folder}/b.csv"]).collect()}
    assert sums == {2023: 8, 2022: 12}


def test_positional_text_keeps_spaces(spark, tmp_folder):
    _write(f"{tmp_folder}/tsv/a.txt", "1\t  padded name \n2\t\n")
    _write(f"{tmp_folder}/tsv/b.txt", "3\tplain\n")
    rows = sorted(tuple(r) for r in read_positional_text(spark, f"{tmp_folder}/tsv").collect())
    assert rows == [("1", "  padded name "), ("2", None), ("3", "plain")]


def test_listing_skips_markers_and_empty_files(spark, tmp_folder):
    _write(f"{tmp_folder}/land/m=1/a.parquet", b"x" * 10)
    _write(f"{tmp_folder}/land/m=2/b.parquet", b"y" * 20)
    _write(f"{tmp_folder}/land/_SUCCESS", b"")
    _write(f"{tmp_folder}/land/.a.crc", b"crc")
    _write(f"{tmp_folder}/land/m=2/empty.parquet", b"")
    rows = list_files(spark, f"{tmp_folder}/land").collect()
    assert sorted(os.path.basename(r["path"]) for r in rows) == ["a.parquet", "b.parquet"]
    assert sum(r["length"] for r in rows) == 30


def test_file_heads_read_first_lines(spark, tmp_folder):
    _write(f"{tmp_folder}/raw/long.csv", "".join(f"line {i}\r\n" for i in range(1, 100)))
    _write(f"{tmp_folder}/raw/short.csv", "only\nno end")
    rows = file_heads(spark, f"{tmp_folder}/raw", 3).collect()
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["line"]) for r in rows)
    assert got == [("long.csv", 1, "line 1"), ("long.csv", 2, "line 2"), ("long.csv", 3, "line 3"),
                   ("short.csv", 1, "only"), ("short.csv", 2, "no end")]


def _zip(path: str, members: dict[str, bytes], dirs=()) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for d in dirs:
            z.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            z.writestr(name, data)
    _write(path, buf.getvalue())


def test_zip_members_and_extraction(spark, tmp_folder):
    # Made-up season rows, one with a quoted line break and one with an empty url.
    seasons = b'1950,http://a.example/1950\n1951,"http://a.example/19\n51"\n1952,\n1950,http://a.example/1950\n'
    _zip(f"{tmp_folder}/z/one.zip", {"top/seasons.csv": seasons, "top/readme.txt": b"hello"}, dirs=["top/"])
    _zip(f"{tmp_folder}/z/two.zip", {"lookup/zones.csv": b"1,a\n"})
    _write(f"{tmp_folder}/z/notes.txt", b"not a zip")
    members = sorted((os.path.basename(r["archive"]), r["member"], r["size"])
                     for r in zip_members(spark, f"{tmp_folder}/z").collect())
    assert members == [("one.zip", "top/readme.txt", 5), ("one.zip", "top/seasons.csv", len(seasons)),
                       ("two.zip", "lookup/zones.csv", 4)]
    table = zip_csv_table(spark, f"{tmp_folder}/z", "seasons.csv", ["year", "url"])
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["int", "string"]
    assert sorted(table.collect(), key=repr) == sorted(
        [(1950, "http://a.example/1950"), (1951, "http://a.example/19\n51"), (1952, None),
         (1950, "http://a.example/1950")], key=repr)


def test_zip_ingest_saves_once(spark, tmp_folder):
    import pytest
    from quarry.session import unique_name
    _zip(f"{tmp_folder}/z/s.zip", {"seasons.csv": b"2001,u\n2002,v\n"})
    name = unique_name("seasons")
    assert ingest.zip_csv_ingest(spark, f"{tmp_folder}/z", "seasons.csv", ["year", "url"], name).count() == 2
    with pytest.raises(Exception):
        ingest.zip_csv_ingest(spark, f"{tmp_folder}/z", "seasons.csv", ["year", "url"], name)


def test_type_inference(spark):
    df = spark.createDataFrame([("1", "2.5", "x", None, "3000000000"), (None, "3", "4", None, "1")],
                               "a string, b string, c string, d string, e string")
    typed = infer_and_cast(df, ["a", "b", "c", "d", "e"])
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["int", "double", "string", "string", "bigint"]


def test_missing_member_gives_no_rows(spark, tmp_folder):
    _zip(f"{tmp_folder}/z/a.zip", {"other.csv": b"1,2\n"})
    assert zip_csv_table(spark, f"{tmp_folder}/z", "seasons.csv", ["year", "url"]).count() == 0


def test_header_only_in_first_part(spark, tmp_folder):
    from quarry.sources.csv import read_csv_header_first
    _write(f"{tmp_folder}/h/part-0.csv", HEADER + "2023,1,SAN,1,0\n")
    _write(f"{tmp_folder}/h/part-1.csv", "2023,2,OAK,2,0\n2024,3,OAK,3,0\n")
    schema = infer_schema(spark, f"{tmp_folder}/h/part-0.csv")
    rows = sorted(tuple(r) for r in read_csv_header_first(spark, f"{tmp_folder}/h", schema).collect())
    assert rows == [(2023, 1, "SAN", 1, 0), (2023, 2, "OAK", 2, 0), (2024, 3, "OAK", 3, 0)]
