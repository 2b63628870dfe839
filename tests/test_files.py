"""Round trips through the CSV and text sources and sinks, and tables in versions."""
import datetime
import decimal
import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import files

COLUMNS = [("id", "bigint"), ("name", "string"), ("zip", "string"), ("active", "boolean"), ("price", "decimal(10,2)"),
           ("day", "date"), ("at", "timestamp_ntz"), ("rate", "double")]
DDL = ", ".join(f"{n} {t}" for n, t in COLUMNS)
# texts made up for the test
TEXTS = ['Trek 820 "Disc" - 2016', "O'Brien's Bike", "  outer spaces \t", "a,b;c", "back\\slash\\", '\\"', "line\nbreak", "two\r\nsigns",
         "\n", '"', "été ß 漢字", "#no comment", "NULL", "00501", "x\n\"y\",\n"]


def rows_of(texts):
    at = datetime.datetime(2018, 3, 1, 23, 59, 59, 123456)
    return [(2**62 + i, t, f"0{i}", bool(i % 2), decimal.Decimal("1234567.89"), at.date(), at, 0.1) for i, t in enumerate(texts)]


def test_csv_round_trip_keeps_every_character(spark, tmp_path):
    rows = rows_of(TEXTS) + [(None,) * 8, (5, None, "", None, None, None, None, None)]
    files.csv_sink(spark.createDataFrame(rows, DDL).repartition(3), str(tmp_path / "t"))
    back = files.read_csv_table(spark, str(tmp_path / "t"), COLUMNS[::-1])
    assert back.columns == [n for n, _ in COLUMNS[::-1]]
    got = {tuple(r)[::-1] for r in back.collect()}
    assert {tuple(x if x != "" else None for x in r) for r in got} == {tuple(x if x != "" else None for x in r) for r in rows}


@pytest.mark.parametrize("kind,text", [
    ("int", "12x"), ("int", "1.0"), ("int", "3000000000"), ("bigint", "1e3"), ("decimal(10,2)", "1.005"), ("decimal(4,2)", "123.00"),
    ("date", "2018-02-30"), ("date", "2018"), ("boolean", "maybe"), ("timestamp_ntz", "2018-01-01"), ("double", "n/a")])
def test_value_that_does_not_fit_stops_the_load(spark, tmp_path, kind, text):
    (tmp_path / "t.csv").write_text(f"other,v\n1,{text}\n")
    with pytest.raises(Exception, match=f"no {kind.split('(')[0]}"):
        files.read_csv_table(spark, str(tmp_path / "t.csv"), [("v", kind)]).collect()


def test_values_with_spaces_zeros_and_signs_fit(spark, tmp_path):
    (tmp_path / "t.csv").write_text('i,d,b,extra\n" +7 ",-1.500,TRUE,x\n007,3,0,\n')
    got = files.read_csv_table(spark, str(tmp_path / "t.csv"), [("b", "boolean"), ("d", "decimal(4,2)"), ("i", "int")]).collect()
    assert [tuple(r) for r in got] == [(True, decimal.Decimal("-1.50"), 7), (False, decimal.Decimal("3.00"), 7)]


def test_broken_files_stop_the_load(spark, tmp_path):
    (tmp_path / "few.csv").write_text("a,b\n1\n")
    with pytest.raises(ValueError, match="missing columns"):
        files.read_csv_table(spark, str(tmp_path / "few.csv"), [("c", "int")])
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_csv_table(spark, str(tmp_path / "few.csv"), [("a", "int")]).collect()
    (tmp_path / "two").mkdir()
    (tmp_path / "two" / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two" / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_csv_table(spark, str(tmp_path / "two"), [("a", "int")]).collect()


def test_text_sink_writes_lines_in_order(spark, tmp_path):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "line_no int, line string")
    out = str(tmp_path / "t")
    files.text_sink(df, out, order_by=["line_no"])
    assert [r.value for r in spark.read.text(out).collect()] == ["a", "b", "c"]
    assert spark.read.text(out).select(F.input_file_name()).distinct().count() == 1
