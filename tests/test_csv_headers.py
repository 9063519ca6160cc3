from pathlib import Path

from strata.sources.csv import read_csv


def test_columns_follow_the_header_that_was_read(spark, scratch, monkeypatch):
    # Rows made up for the test; the first column is unnamed, as pandas writes it.
    for k in range(3):
        Path(scratch, f"{k}.csv").write_text(f',b,a\n0,"x, {k}",{k}\n')
    schemas = []
    plain = type(spark.read).csv
    monkeypatch.setattr(type(spark.read), "csv", lambda self, path, schema=None, **o: schemas.append(schema) or plain(self, path, schema, **o))
    rows = read_csv(spark, scratch)
    assert rows.columns == ["b", "a"] and {(r.a, r.b) for r in rows.collect()} == {(str(k), f"x, {k}") for k in range(3)}
    assert [s.fieldNames() for s in schemas] == [["_c0", "b", "a"]]


def test_names_that_repeat_are_left_to_spark(spark, scratch):
    folder = Path(scratch, "b=7")
    folder.mkdir()
    (folder / "0.csv").write_text("a,b,c\n1,7,3\n")
    assert read_csv(spark, scratch).select("a", "b", "c").first()[:] == ("1", 7, "3")
