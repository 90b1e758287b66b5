"""Table scripts read back column by column, and references that lead nowhere."""

import pytest

from stratasnap.operators import references, structure
from stratasnap.operators.harvest import Catalog

# A made-up script whose expressions hold quotes, commas, brackets, line breaks and key words.
SCRIPT = "\r\n".join([
    "-- Table: [s]", "", "SET ANSI_NULLS ON", "GO", "", "CREATE TABLE [s]]x].[t, (1)]", "(",
    "    [Id] [int] IDENTITY(1,5) NOT NULL,",
    "    [ A]],b] [dbo].[Short name] SPARSE NULL CONSTRAINT [D,F] DEFAULT (N'it''s NOT NULL, (['),",
    "    [Sum] AS ([Id]+(1),", "    ' PERSISTED NOT NULL') PERSISTED NOT NULL,",
    "    [Any] AS (isnull([Id],(0))),",
    "    [From] [datetime2](7) GENERATED ALWAYS AS ROW START HIDDEN NOT NULL,",
    "    PERIOD FOR SYSTEM_TIME ([From], [To]),",
    "    CONSTRAINT [PK ,] PRIMARY KEY CLUSTERED ([ A]],b] DESC, [id] ASC) WITH (IGNORE_DUP_KEY = ON),",
    "    UNIQUE NONCLUSTERED ([Sum] ASC),", "    CHECK ([Id]>(0))", ")",
    "WITH (SYSTEM_VERSIONING = ON (HISTORY_TABLE = [s].[h]))", "GO", ""])


def test_columns_of_a_script(spark):
    scripts = spark.createDataFrame(
        [("d", SCRIPT), ("d", SCRIPT.replace("(0))),", "(0)),")), ("e", "CREATE VIEW x"), ("e", None)],
        "database_name string, content string")
    found = structure.restore_columns(scripts)
    assert [tuple(r) for r in found.result.orderBy("column_no").collect()] == [
        ("d", "s]x", "t, (1)", 1, "Id", "[int]", False, True, None, None, 2),
        ("d", "s]x", "t, (1)", 2, " A],b", "[dbo].[Short name]", True, False,
         "(N'it''s NOT NULL, ([')", None, 1),
        ("d", "s]x", "t, (1)", 3, "Sum", None, False, False, None,
         "([Id]+(1),\r\n    ' PERSISTED NOT NULL')", None),
        ("d", "s]x", "t, (1)", 4, "Any", None, True, False, None, "(isnull([Id],(0)))", None),
        ("d", "s]x", "t, (1)", 5, "From", "[datetime2](7)", False, False, None, None, None)]
    assert sorted(e.database_name for e in found.events.collect()) == ["d", "e", "e"]


@pytest.fixture()
def catalog(spark):
    """A made-up catalog with what references are looked up in."""
    objects = spark.createDataFrame(
        [("d", 1, "S", "Orders", "U"), ("d", 2, "s", "Names", "U"), ("d", 3, "s", "names", "U"),
         ("e", 2, "s", "Other", "U"), ("d", 4, "s", "View", "V")],
        "database_name string, object_id bigint, schema_name string, object_name string, "
        "object_type string")
    columns = spark.createDataFrame(
        [("d", 1, "Id"), ("d", 2, "Key"), ("d", 3, "Id"), ("e", 2, "Gone")],
        "database_name string, object_id bigint, column_name string")
    indexes = spark.createDataFrame(
        [("d", 1, 1, "PK", 1, "ID"), ("d", 1, 2, "IX", 1, "gone"), ("d", 1, 2, "IX", 2, "Id"),
         ("d", 1, 2, "IX", 3, "Gone"), ("d", 1, 2, "IX", 4, "Also"), ("d", 1, 3, None, 1, None)],
        "database_name string, object_id bigint, index_id int, index_name string, "
        "index_column_id int, column_name string")
    keys = spark.createDataFrame(
        [("d", 7, 1, "right", "s", "names", 1, "id", "ID"),
         ("d", 8, 1, "exact", "s", "Names", 1, "Id", "Id"), ("d", 8, 1, "exact", "s", "Names", 2, "X", "Key"),
         ("d", 9, 1, "lost", "s", "Other", 1, "Id", "Gone"), ("d", 10, 1, "none", None, "Names", 1, "Id", "Key"),
         ("d", 11, 1, "view", "s", "View", 1, "Id", "Id")],
        "database_name string, foreign_key_id bigint, parent_object_id bigint, foreign_key_name string, "
        "ref_schema_name string, ref_table_name string, column_ordinal int, parent_column_name string, "
        "ref_column_name string")
    parts = dict.fromkeys(Catalog.__dataclass_fields__)
    return Catalog(**parts | {"objects": objects, "columns": columns, "indexes": indexes,
                              "foreign_keys": keys})


def test_references_that_lead_nowhere(catalog):
    found = references.broken_references(catalog)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[3]) == [
        ("d", 1, "index", 2, "IX", ["gone", "Also"], None, []),
        ("d", 1, "foreign_key", 8, "exact", ["X"], True, ["Id"]),
        ("d", 1, "foreign_key", 9, "lost", [], False, []),
        ("d", 1, "foreign_key", 10, "none", [], False, []),
        ("d", 1, "foreign_key", 11, "view", [], False, [])]
