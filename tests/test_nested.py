import pytest
from pyspark.sql import functions as F

from snaplake.operators.nested import parse_json_records, select_fields, to_json_text
from snaplake.schemas import TITLE_ELEMENT


def _elements(spark):
    # made-up title elements for the test
    rows = [
        ((1, "u", "Alpha", "Finished Airing", None, 8.5, 120, False, ("1998-04-03T00:00:00+00:00", None), "x"),),
        ((2, "u", "Beta", None, None, None, None, None, None, None),),
    ]
    return spark.createDataFrame(rows, f"e {TITLE_ELEMENT.simpleString()}")


def test_select_fields_skips_absent_and_unlisted_and_lifts_aired(spark):
    df = _elements(spark).select(*select_fields(F.col("e"), TITLE_ELEMENT, ["mal_id", "aired", "season", "title"]))
    assert df.columns == ["mal_id", "aired_from", "aired_to", "title"]
    rows = df.orderBy("mal_id").collect()
    assert rows[0].aired_from == "1998-04-03T00:00:00+00:00" and rows[0].aired_to is None
    assert rows[1].aired_from is None and rows[1].aired_to is None


def test_json_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, [1, 2])], "a int, b string, c array<int>")
    text = df.select(to_json_text(["a", "b", "c"]).alias("t"))
    assert text.first().t == '{"a":1,"b":null,"c":[1,2]}'
    back = parse_json_records(text, "t", df.schema)
    assert back.collect() == df.collect()


@pytest.mark.parametrize("text,expected", [('{"a": 3}', (3, None)), ("not json", (None, None))])
def test_parse_json_records_missing_and_bad(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = parse_json_records(df, "t", "a int, b string").first()
    assert (row.a, row.b) == expected
