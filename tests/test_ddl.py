"""Statements and files of a small catalog, compared with texts written by hand."""

import json
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stratasnap.operators import catalog as catalog_files
from stratasnap.operators import ddl, harvest

# A made-up database: a table with keys, a view, a trigger, a sequence, a synonym, a table type.
OBJECT = {"database_name": "shop", "schema_id": 5, "schema_name": "sales", "schema_owner": "dbo",
          "parent_object_id": 0, "is_ms_shipped": False, "temporal_type": 0,
          "uses_ansi_nulls": True, "uses_quoted_identifier": True}
OBJECTS = [
    {"object_id": 1, "object_name": "Orders", "object_type": "U", "properties": [
        {"minor_id": 0, "name": "Note", "value": "It's"},
        {"minor_id": 2, "name": "Note", "value": "a\r\nGO\r\nb"}]},
    {"object_id": 2, "object_name": "Open]", "object_type": "V",
     "definition": "\r\n\tCREATE VIEW x AS SELECT 1 AS a\r\n", "uses_ansi_nulls": False},
    {"object_id": 3, "object_name": "OnInsert", "object_type": "TR", "parent_object_id": 1,
     "is_disabled": True, "definition": None},
    {"object_id": 4, "object_name": "Numbers", "object_type": "SO", "sequence": {
        "type_name": "decimal", "precision": 9, "scale": 0, "start_value": "1", "increment": "2",
        "minimum_value": "1", "maximum_value": "99", "is_cycling": True, "is_cached": True,
        "cache_size": None}},
    {"object_id": 5, "object_name": "Old", "object_type": "SN", "synonym_target": "[a].[b]"},
    {"object_id": 6, "object_name": "Ids", "object_type": "TT"},
]
COLUMN = {"database_name": "shop", "object_id": 1, "type_name": "int", "type_schema_name": "sys",
          "is_user_defined_type": False, "system_type_name": "int", "max_length": 4,
          "precision": 10, "scale": 0, "is_nullable": False, "is_identity": False,
          "is_computed": False, "is_sparse": False, "is_rowguidcol": False,
          "generated_always_type": 0, "is_hidden": False}
COLUMNS = [
    {"column_id": 1, "column_name": "Id", "is_identity": True, "seed_value": "1",
     "increment_value": "5"},
    {"column_id": 2, "column_name": "Name", "type_name": "nvarchar", "max_length": 100,
     "is_nullable": True, "default_name": "DF_1", "default_definition": "(N'x')",
     "default_is_system_named": False},
    {"column_id": 4, "column_name": "Twice", "is_computed": True, "is_persisted": True,
     "computed_definition": "([Id]*(2))"},
    {"object_id": 6, "column_id": 1, "column_name": "Id"},
]
INDEX = {"database_name": "shop", "object_id": 1, "is_unique": False, "is_primary_key": False,
         "is_unique_constraint": False, "is_system_named": False, "ignore_dup_key": False,
         "is_hypothetical": False, "included_columns": []}
INDEXES = [
    {"index_id": 1, "index_name": "PK_Orders", "index_type": 1, "is_primary_key": True,
     "key_columns": ["Id"], "key_descending": [False]},
    {"index_id": 2, "index_name": "IX_Name", "index_type": 2, "is_unique": True,
     "key_columns": ["Name", "Id"], "key_descending": [True, False],
     "included_columns": ["Twice"], "filter_definition": "([Id]>(5))"},
]
CONSTRAINT = {"database_name": "shop", "parent_object_id": 1, "is_system_named": False,
              "is_disabled": False, "is_not_trusted": True}
CONSTRAINTS = [
    {"constraint_id": 8, "constraint_type": "C", "constraint_name": "CK_Id", "is_disabled": True,
     "check_definition": "([Id]>(0))"},
    {"constraint_id": 9, "constraint_type": "F", "constraint_name": "FK_Name",
     "ref_schema_name": "sales", "ref_table_name": "Names", "delete_action": "SET_NULL",
     "update_action": "NO_ACTION", "parent_columns": ["Name"], "ref_columns": ["Key"]},
]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    def table(name, base, rows):
        schema = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        return spark.createDataFrame([base | row for row in rows], schema)

    return [table("catalog_objects", OBJECT, OBJECTS), table("catalog_columns", COLUMN, COLUMNS),
            table("catalog_indexes", INDEX, INDEXES),
            table("catalog_constraints", CONSTRAINT, CONSTRAINTS)]


@pytest.fixture(scope="module")
def catalog(tables):
    return harvest.harvest_catalog(*tables).store()


def _texts(df, column="stmt"):
    return sorted(row[column] for row in df.collect() if row[column] is not None)


def _files(spark, tables):
    cat = harvest.harvest_catalog(*tables)
    online = spark.createDataFrame([("shop", "shop/PROD/")], "database_name string, base_path string")
    paths = ddl.assign_paths(cat, tables[0], online).result
    return {row.relative_path: row.content for row in
            ddl.assemble_files(paths, ddl.statements(cat, tables[0])).collect()}


def test_table(catalog):
    assert ddl.render_tables(catalog).first().create_stmt == "\r\n".join([
        "CREATE TABLE [sales].[Orders]", "(",
        "    [Id] [int] IDENTITY(1,5) NOT NULL,",
        "    [Name] [nvarchar](50) NULL CONSTRAINT [DF_1] DEFAULT (N'x'),",
        "    [Twice] AS ([Id]*(2)) PERSISTED NOT NULL,",
        "    CONSTRAINT [PK_Orders] PRIMARY KEY CLUSTERED ([Id] ASC),",
        "    CONSTRAINT [CK_Id] CHECK ([Id]>(0))", ")"])


def test_repeated_dumps_count_once_without_aggregating_wide_rows(tables, capsys):
    objects, columns = (t.union(t) for t in tables[:2])
    found = harvest.harvest_columns(objects, columns)
    assert sorted((r.object_id, r.column_id) for r in found.collect()) == [
        (1, 1), (1, 2), (1, 4), (6, 1)]
    found.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_large_catalogs_are_dealt_out_over_more_tasks(spark, tables, monkeypatch):
    times = spark.range(50).withColumnRenamed("id", "n")
    many = [t.crossJoin(times).withColumn(key, F.col(key) + 10 * F.col("n")).drop("n") for t, key in
            zip(tables, ("object_id", "object_id", "object_id", "parent_object_id"), strict=True)]
    usual = harvest.harvest_catalog(*many)
    monkeypatch.setattr(harvest, "ROWS_PER_TASK", 20)
    dealt = harvest.harvest_catalog(*many)
    assert dealt.parts > usual.parts
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # such catalogs aren't broadcast
    try:
        assert ddl.table_bodies(dealt).rdd.getNumPartitions() == dealt.parts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for render in (ddl.render_tables, ddl.render_types):
        found = sorted(render(dealt).collect())
        assert len(found) >= 50
        assert found == sorted(render(usual).collect())


def test_each_kind_of_body_line_is_sorted_in_tasks_of_its_own(catalog):
    plan = ddl.table_bodies(replace(catalog, parts=3))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(object_id#\d+L?, \d+\), REPARTITION", plan)) == 4


def test_stored_lines_are_read_instead_of_rendered_again(catalog, tables):
    stored = ddl.store_rendered(catalog, tables[0])
    files = ddl.table_bodies(stored).inputFiles()
    assert files and all("/stored-" in f for f in files)
    found, usual = (sorted(ddl.all_statements(c, tables[0]).collect(), key=str)
                    for c in (stored, catalog))
    assert found == usual


def test_statements_beside_the_table(catalog, tables):
    assert _texts(ddl.render_indexes(catalog)) == [
        "CREATE UNIQUE NONCLUSTERED INDEX [IX_Name] ON [sales].[Orders] ([Name] DESC, [Id] ASC) "
        "INCLUDE ([Twice]) WHERE ([Id]>(5))"]
    assert _texts(ddl.render_foreign_keys(catalog)) == [
        "ALTER TABLE [sales].[Orders] WITH NOCHECK ADD CONSTRAINT [FK_Name] FOREIGN KEY ([Name])"
        "\r\n    REFERENCES [sales].[Names] ([Key]) ON DELETE SET NULL"]
    assert _texts(ddl.render_checks(catalog), "nocheck_stmt") == [
        "ALTER TABLE [sales].[Orders] NOCHECK CONSTRAINT [CK_Id]"]
    owner = "@level0type = N'SCHEMA', @level0name = N'sales', @level1type = N'TABLE', " \
            "@level1name = N'Orders'"
    assert _texts(ddl.render_properties(catalog, tables[0])) == [
        f"EXEC sys.sp_addextendedproperty @name = N'Note', @value = N'It''s', {owner};",
        "EXEC sys.sp_addextendedproperty @name = N'Note', @value = N'a' + NCHAR(13) + NCHAR(10) + "
        f"N'GO' + NCHAR(13) + NCHAR(10) + N'b', {owner}, @level2type = N'COLUMN', "
        "@level2name = N'Name';"]


def test_other_objects(catalog, tables):
    assert _texts(ddl.render_trigger_states(catalog, tables[0])) == [
        "DISABLE TRIGGER [sales].[OnInsert] ON [sales].[Orders]"]
    assert _texts(ddl.render_schemas(catalog)) == ["CREATE SCHEMA [sales] AUTHORIZATION [dbo]"]
    assert _texts(ddl.render_synonyms(catalog)) == ["CREATE SYNONYM [sales].[Old] FOR [a].[b]"]
    assert _texts(ddl.render_types(catalog)) == [
        "CREATE TYPE [sales].[Ids] AS TABLE\r\n(\r\n    [Id] [int] NOT NULL\r\n)"]
    assert _texts(ddl.render_sequences(catalog)) == ["\r\n".join([
        "CREATE SEQUENCE [sales].[Numbers] AS [decimal](9,0)", "    START WITH 1",
        "    INCREMENT BY 2", "    MINVALUE 1", "    MAXVALUE 99", "    CYCLE", "    CACHE"])]
    modules = {r.object_id: r for r in ddl.render_modules(catalog).collect()}
    assert modules[2].definition_stmt == "CREATE VIEW x AS SELECT 1 AS a"
    assert modules[2].ansi_stmt == "SET ANSI_NULLS OFF"
    assert modules[3].definition_stmt == ddl.UNREADABLE


def test_only_the_changed_object_gets_another_file(spark, tables):
    before = _files(spark, tables)
    assert sorted(before) == [
        "shop/PROD/Schemas/sales.sql", "shop/PROD/Sequences/sales.Numbers.sql",
        "shop/PROD/Synonyms/sales.Old.sql", "shop/PROD/Tables/sales.Orders.sql",
        "shop/PROD/Triggers/sales.Orders.OnInsert.sql", "shop/PROD/Types/sales.Ids.sql",
        "shop/PROD/Views/sales.Open].sql"]
    twice = [t.unionAll(t).repartition(3) for t in tables[:2]] + tables[2:]
    assert _files(spark, twice) == before
    changed = tables[1].withColumn("is_nullable", F.col("is_nullable") | (F.col("object_id") == 6))
    after = _files(spark, [tables[0], changed, *tables[2:]])
    assert [p for p in before if before[p] != after[p]] == ["shop/PROD/Types/sales.Ids.sql"]


def test_identity_without_seed_is_an_error(tables):
    seedless = tables[1].withColumn("seed_value", F.lit(None).cast("string"))
    broken = harvest.harvest_catalog(tables[0], seedless, *tables[2:])
    found = ddl.incomplete_objects(broken, tables[0])
    assert [(r.object_id, r.part) for r in found.result.collect()] == [(1, "column")]
    assert [r.scope for r in ddl.failed_scopes(found.events).collect()] == ["shop"]


def test_catalog_lines(spark, catalog):
    described = replace(catalog, properties=catalog.properties.withColumn(
        "property_name", F.lit("MS_Description")))
    online = spark.createDataFrame([("shop", "shop/PROD/")], "database_name string, base_path string")
    configured = spark.createDataFrame([("shop", 1)], "database_name string, object_id bigint")
    file = catalog_files.catalog_jsonl(
        catalog_files.catalog_records(described, configured), online).first()
    assert file.relative_path == "shop/PROD/catalog.jsonl"
    table, view, end = file.content.split("\r\n")
    assert json.loads(table) == {
        "type": "Table", "schema": "sales", "name": "Orders", "file": "Tables/sales.Orders.sql",
        "description": "It's", "configData": "ConfigData/sales.Orders.sql",
        "columns": [
            {"name": "Id", "type": "[int]", "nullable": False, "identity": True},
            {"name": "Name", "type": "[nvarchar](50)", "nullable": True, "default": "(N'x')",
             "description": "a\r\nGO\r\nb"},
            {"name": "Twice", "type": "[int]", "nullable": False, "computed": "([Id]*(2))"}],
        "primaryKey": ["Id"],
        "foreignKeys": [{"name": "FK_Name", "columns": ["Name"], "referencedTable": "sales.Names",
                         "referencedColumns": ["Key"]}]}
    assert json.loads(view) == {"type": "View", "schema": "sales", "name": "Open]",
                                "file": "Views/sales.Open].sql"}
    assert end == ""
