"""A whole nightly export of made-up databases, one of which can't be scripted."""

import pytest

from stratasnap.plans import export
from stratasnap.sources.tables import Tables, read_table

# Made-up input: "shop" is fine, "bank" has an identity column without a seed, "depot" is offline.
DATABASES = [{"database_name": name, "is_active": active, "state_desc": state,
              "compatibility_level": 150} for name, active, state in [
                  ("shop", True, "ONLINE"), ("bank", True, "ONLINE"), ("depot", True, "OFFLINE"),
                  ("closed", False, "ONLINE")]]
OBJECT = {"schema_id": 5, "schema_name": "sales", "parent_object_id": 0, "is_ms_shipped": False}
COLUMN = {"object_id": 1, "type_name": "int", "type_schema_name": "sys", "system_type_name": "int",
          "is_user_defined_type": False, "max_length": 4, "precision": 10, "scale": 0,
          "is_nullable": False, "is_computed": False, "is_sparse": False, "is_rowguidcol": False,
          "generated_always_type": 0, "is_hidden": False}
OBJECTS = [OBJECT | {"database_name": d, "object_id": 1, "object_name": "Items", "object_type": "U"}
           for d in ("shop", "bank", "depot", "closed")]
COLUMNS = [COLUMN | {"database_name": d, "column_id": 1, "column_name": "Id",
                     "is_identity": d == "bank"} for d in ("shop", "bank", "depot", "closed")]
OLD_FILES = [{"relative_path": f"{d}/TEST/Tables/old.sql", "scope": d, "object_type": "Table",
              "object_name": "old", "content": f"old {d}", "run_id": 4}
             for d in ("shop", "bank", "depot", "closed")]
JOBS = [{"job_id": str(i), "job_name": name, "enabled": True, "category_name": "c",
         "notify_level_eventlog": 0, "notify_level_email": 0, "delete_level": 0,
         "start_step_id": 1, "steps": [], "schedules": []}
        for i, name in enumerate(["Load all", "Clean up"])]


@pytest.fixture()
def root(spark, sf001, scratch):
    rows = {"export_databases": DATABASES, "catalog_objects": OBJECTS, "catalog_columns": COLUMNS,
            "snapshot_files": OLD_FILES, "agent_jobs": JOBS,
            "export_runs": [{"run_id": 6}],
            "export_settings": [{"setting_key": "environment", "setting_value": "TEST"},
                                {"setting_key": "ExportMode", "setting_value": "export"},
                                {"setting_key": "ConfigDataMaxRows", "setting_value": ""}],
            "export_job_patterns": [{"job_name_pattern": "Load%", "is_active": True},
                                    {"job_name_pattern": "%", "is_active": False}]}
    for name in (*rows, "export_table_specs", "catalog_indexes", "catalog_constraints",
                 "param_values", "user_table_rows", "published_files"):
        schema = read_table(spark, sf001, name).schema
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_failed_and_offline_databases_keep_their_files(spark, root):
    files = {r.relative_path: r for r in export.export_snapshot(spark, root).collect()}
    server = "_Server/TEST/node-kestrel-01/"
    assert sorted(files) == sorted([
        "bank/TEST/Tables/old.sql", "depot/TEST/Tables/old.sql", "shop/TEST/Schemas/sales.sql",
        "shop/TEST/Tables/sales.Items.sql", "shop/TEST/catalog.jsonl", "shop/TEST/database.json",
        f"{server}Jobs/Load all.sql", f"{server}manifest.txt"])
    assert {p.split("/")[0]: r.run_id for p, r in files.items()} == {
        "bank": 4, "depot": 4, "shop": 7, "_Server": 7}
    assert files["bank/TEST/Tables/old.sql"].content == "old bank"
    assert "[Id] [int] NOT NULL" in files["shop/TEST/Tables/sales.Items.sql"].content


def test_run_row(spark, root):
    run = export.nightly_export_cycle(spark, root).first()
    assert (run.run_id, run.export_mode, run.status, run.file_count) == (7, "Export", "Failed", 8)
    assert run.error_count == 2 and run.warning_count == 1 and run.written is None
    check = export.nightly_export_cycle(spark, root, "DriftCheck").first()
    assert check.findings == 8 and check.export_mode == "DriftCheck"
    off = export.nightly_export_cycle(spark, root, "Off").first()
    assert (off.status, off.file_count, off.error_count) == ("Skipped", 4, 0)


def test_settings_and_patterns_come_from_their_tables(spark, root):
    found = export.stored_settings(Tables(spark, root))
    assert (found.default_env, found.mode, found.max_rows) == ("TEST", "Export", 10_000)
    assert found.job_patterns == ("Load%",)
