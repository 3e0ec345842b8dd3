"""Reading CSV files with columns in different orders."""

from pyspark.sql import types as T

from tipoff.sources.csv_files import read_csv_files


def test_files_are_bound_by_their_own_headers(spark, tmp_path):
    # Made-up rows, two of them damaged on purpose.
    (tmp_path / "a.csv").write_text('ID,NAME,SCORE\n1," say ""hi"", you ",2.5\n2,"two\nlines",x\n3,,\n3,,\n')
    (tmp_path / "b.csv").write_text('SCORE,NAME,ID\n7,Zoë,4.0\n8,"",5\n,bad,6x\n')
    schema = T.StructType().add("ID", "long").add("NAME", "string").add("SCORE", "double")
    rows, damaged = read_csv_files(spark, str(tmp_path), schema)
    assert rows.dtypes == [("ID", "bigint"), ("NAME", "string"), ("SCORE", "double")]
    assert [tuple(r) for r in rows.orderBy("ID").collect()] == [
        (1, ' say "hi", you ', 2.5), (3, None, None), (3, None, None), (4, "Zoë", 7.0), (5, None, 8.0)
    ]
    found = [(r.FILE.rsplit("/", 1)[1], r.ID, r.NAME, r.SCORE, r.DAMAGED_COLUMN) for r in damaged.orderBy("ID").collect()]
    assert found == [("a.csv", "2", "two\nlines", "x", "SCORE"), ("b.csv", "6x", "bad", None, "ID")]


def test_a_file_is_taken_apart_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID\n1\n2x\n")
    for frame in read_csv_files(spark, str(tmp_path), T.StructType().add("ID", "long")):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert " csv" not in plan and "parquet" in plan
