"""Data scripts of the configured table: layout, masking, cap and parts."""

from pyspark.sql import functions as F

from stratasnap.operators import data
from stratasnap.plans import data_jobs
from stratasnap.sources.tables import Tables


def test_layout_comes_from_catalog_and_spec(spark, sf001):
    layout = data_jobs.table_layout(Tables(spark, sf001), *data_jobs.PARAM_SPEC)
    names = [c.name for c in layout.columns]
    assert "row_version" not in names and names[0] == "entry_id"
    assert layout.masked == ["payload", "secret"]
    assert layout.order == ["tenant", "param_key"] and layout.has_identity


def test_export_file_and_skip_above_cap(spark, sf001):
    full = data_jobs.export_table_data(spark, sf001).first()
    n = spark.read.parquet(f"{sf001}/param_values.parquet").count()
    assert full.row_count == n and full.insert_lines == n
    lines = full.content.split("\r\n")
    assert lines[-1] == "" and lines[-2] == "GO"
    inserts = [x for x in lines if x.startswith("INSERT INTO [cfg].[param_values]")]
    assert len(inserts) == n
    assert all("N'***'" in x for x in inserts)
    assert "pw-" not in full.content
    skipped = data_jobs.export_table_data(spark, sf001, max_rows=n - 1).first()
    assert skipped.insert_lines == 0 and "INSERT" not in skipped.content
    assert data_jobs.export_table_data(spark, sf001, max_rows="oops").first().insert_lines == n


def test_parts_cover_every_row_once(spark, sf001):
    parts = data_jobs.assemble_data_script(spark, sf001, rows_per_part=700).orderBy("part_no") \
        .collect()
    n = spark.read.parquet(f"{sf001}/param_values.parquet").count()
    assert sum(p.insert_lines for p in parts) == n
    assert parts[0].first_row_no == 1 and parts[-1].last_row_no == n
    assert all(("DELETE FROM" in p.content) == (p.part_no == 1) for p in parts)


def test_empty_table_keeps_its_delete(spark):
    df = spark.createDataFrame([], "id long, name string")
    layout = data.layout_from_schema(df, "dbo", "empty", order=["id"])
    lines = spark.createDataFrame([], "row_no long, line string")
    part = data.assemble_data_script(lines, layout, 0, 10).collect()
    assert len(part) == 1 and part[0].first_row_no is None
    assert "DELETE FROM [dbo].[empty];" in part[0].content


def test_masking_text_and_other_types(spark):
    df = spark.createDataFrame([(1, None, b"x"), (2, "s", None)], "id long, t string, b binary")
    out = data.mask_columns(df, ["T", "b"]).orderBy("id").collect()
    assert [(r.t, r.b) for r in out] == [("***", None), ("***", None)]
