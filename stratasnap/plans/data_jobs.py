"""Jobs that export table contents as deterministic data scripts.

The export layout of a table (exported columns with their source types,
masks, identity, row order) comes from the catalog and the table's spec;
only that schema-sized metadata is collected to the driver. Row data
stays distributed from the scan to the assembled part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_file_name, encode_text
from ..operators import config, data, harvest, stored_rows
from ..operators.data import ExportColumn, ExportLayout
from ..operators.events import Logged, union_events
from ..session import checkpoint_dir
from ..sources.tables import Tables

# The configured user table these jobs export by default.
PARAM_SPEC = ("ref_core", "cfg", "param_values")
CHECKED_TABLES = ("param_values", "customer", "orders", "lineitem", "events")


def _spec_rows(t: Tables, database: str, schema: str, table: str) -> DataFrame:
    return t.export_table_specs.filter(
        (F.lower("database_name") == database.lower()) & (F.lower("schema_name") == schema.lower())
        & (F.lower("table_name") == table.lower()))


def scanned_specs(t: Tables) -> Logged:
    online = config.online_targets(t.export_databases)
    return data.scan_tables(t.export_table_specs, online, t.catalog_objects)


def _found_spec(t: Tables, database: str, schema: str, table: str) -> DataFrame:
    """The spec row matched to its table, whatever the spec's active flag."""
    spec = _spec_rows(t, database, schema, table)
    objects = t.catalog_objects.filter(F.lower("database_name") == database.lower())
    tables = harvest.kept_objects(objects, "schema_name", "object_name").filter(
        (F.col("object_type") == "U") & (F.lower("database_name") == database.lower())
        & (F.lower("schema_name") == schema.lower()) & (F.lower("object_name") == table.lower()))
    return spec.select(*data.SPEC_KEY).join(
        tables.select("database_name", "object_id"), "database_name", "left"
    ).select(*data.SPEC_KEY, "object_id", F.col("object_id").isNotNull().alias("found"))


def table_layout(t: Tables, database: str, schema: str, table: str,
                 cat: harvest.Catalog | None = None) -> ExportLayout:
    """Exported columns, masks, identity and row order of one configured table.

    ``cat`` is the harvested catalog, if there is one already.
    """
    in_db = F.lower("database_name") == database.lower()
    if cat is None:
        objects = t.catalog_objects.filter(in_db)
        cols = harvest.harvest_columns(objects, t.catalog_columns.filter(in_db))
        idx = harvest.harvest_indexes(objects, t.catalog_indexes.filter(in_db))
    else:
        cols, idx = cat.columns.filter(in_db), cat.indexes.filter(in_db)
    found = _found_spec(t, database, schema, table).persist()
    items = data.explode_column_lists(_spec_rows(t, database, schema, table)).persist()
    try:
        return _layout(schema, table, found, items, cols, idx)
    finally:
        found.unpersist()
        items.unpersist()


def _layout(schema: str, table: str, found: DataFrame, items: DataFrame, cols: DataFrame,
            idx: DataFrame) -> ExportLayout:
    exportable = data.project_exportable(found, cols, items)
    order_rows = data.resolve_row_order(found, items, idx, exportable).result.collect()
    ex_rows = exportable.orderBy("column_id").collect()
    item_rows = items.orderBy("role", "ordinal").collect()
    if not ex_rows:
        raise ValueError(f"table {schema}.{table} has no exportable columns")
    columns = [ExportColumn(r.column_name, (r.system_type_name or "nvarchar").lower(),
                            bool(r.is_identity), bool(r.is_masked)) for r in ex_rows]
    order, desc = [], []
    source = order_rows[0].source if order_rows else "all_columns"
    if source == "explicit":
        seen = set()
        for r in item_rows:
            if r.role == "order" and r.column_name.lower() not in seen:
                seen.add(r.column_name.lower())
                order.append(r.column_name)
                desc.append(False)
    elif source == "primary_key":
        pk = idx.filter(F.col("is_primary_key") & (F.col("key_ordinal") > 0)).join(
            found.select("database_name", "object_id"), ["database_name", "object_id"]
        ).orderBy("key_ordinal").collect()
        order = [r.column_name for r in pk]
        desc = [bool(r.is_descending) for r in pk]
    else:
        order = [c.name for c in columns if c.sql_type not in data.UNSORTABLE_TYPES]
        desc = [False] * len(order)
    excluded = []
    for r in item_rows:
        if r.role == "exclude" and r.column_name.lower() not in {e.lower() for e in excluded}:
            excluded.append(r.column_name)
    return ExportLayout(schema, table, columns, order, desc, excluded)


def _bind(df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Rename the table's columns to the catalog's spelling of the exported ones."""
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [c.name for c in layout.columns if c.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns {missing} of {layout.target} are not in the table")
    keep = {c.name.lower(): c.name for c in layout.columns}
    order_l = {o.lower() for o in layout.order}
    cols = []
    for f in df.schema.fields:
        if f.name.lower() in keep:
            cols.append(F.col(f.name).alias(keep[f.name.lower()]))
        elif f.name.lower() in order_l:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _sort_keys(df: DataFrame, layout: ExportLayout) -> list[Column]:
    keys = data.sort_columns(df, layout.order, layout.order_desc)
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            keys.append(F.col(f.name).cast("string").asc_nulls_first())
    return keys


def numbered_rows(df: DataFrame, layout: ExportLayout) -> DataFrame:
    """The table's rows with global row numbers in export order (source values)."""
    return data.number_rows(df, _sort_keys(df, layout))


def insert_lines(df: DataFrame, layout: ExportLayout, keep: list[str] | None = None
                 ) -> DataFrame:
    """``row_no``, ``line`` (and ``keep`` columns) of the masked, encoded rows."""
    bound = _bind(df, layout)
    missing = [k for k in (keep or []) if k not in bound.columns]
    if missing:
        raise ValueError(f"kept columns {missing} are not exported columns")
    numbered = numbered_rows(bound, layout)
    types = {c.name: c.sql_type for c in layout.columns}
    masked = data.mask_columns(numbered, layout.masked, types)
    lits = data.encode_literals(masked, layout, keep=["row_no", *(keep or [])])
    return lits.select("row_no", *(keep or []), data.insert_line(layout).alias("line"))


def export_table(df: DataFrame, layout: ExportLayout, base_path: str, scope: str,
                 max_rows=data.DEFAULT_MAX_ROWS, rows_per_part: int | None = None,
                 split_above_cap: bool = False) -> Logged:
    """One table's data script as snapshot file rows.

    A table above the cap gives a notice instead of its rows, or, with
    ``split_above_cap``, part files of that many rows.
    """
    spark = df.sparkSession
    cap = data.parse_max_rows(max_rows)
    row_count = df.count()
    if split_above_cap and rows_per_part is None and row_count > cap:
        rows_per_part = max(1, cap)
    name = f"{layout.schema_name}.{layout.table_name}"
    file_stem = F.concat(F.lit(base_path + "ConfigData/"), clean_file_name(F.lit(name)))
    if rows_per_part is None and row_count > cap:
        files = spark.range(1).select(
            F.concat(file_stem, F.lit(".sql")).alias("relative_path"),
            F.lit(scope).alias("scope"), F.lit("ConfigData").alias("object_type"),
            F.lit(row_count).cast("bigint").alias("row_count"),
            F.lit(0).cast("bigint").alias("insert_lines"),
            data.skipped_script(layout, F.lit(row_count), cap).alias("content"))
        events = spark.createDataFrame(
            [("WARN", "T-SQL", scope, f"Table {layout.target} has {row_count} rows, more than "
              f"the cap of {cap}; its data is not exported.")],
            "log_level string, source string, database_name string, message string")
        return Logged(files, events)
    lines = insert_lines(df, layout)
    parts = data.assemble_data_script(lines, layout, row_count, rows_per_part)
    path = F.concat(file_stem, F.lit(".sql")) if rows_per_part is None else F.concat(
        file_stem, F.lit(".part"), F.lpad(F.col("part_no").cast("string"), 5, "0"), F.lit(".sql"))
    files = parts.select(
        path.alias("relative_path"), F.lit(scope).alias("scope"),
        F.lit("ConfigData").alias("object_type"),
        F.lit(row_count).cast("bigint").alias("row_count"), "insert_lines", "content")
    return Logged(files, spark.createDataFrame(
        [], "log_level string, source string, database_name string, message string"))


def _param(t: Tables):
    return t.param_values


def _param_layout(t: Tables) -> ExportLayout:
    return table_layout(t, *PARAM_SPEC)


def explode_column_lists(spark: SparkSession, root: str) -> DataFrame:
    return data.explode_column_lists(Tables(spark, root).export_table_specs)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return scanned_specs(Tables(spark, root)).result


def project_exportable(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cols = harvest.harvest_columns(t.catalog_objects, t.catalog_columns)
    items = data.explode_column_lists(t.export_table_specs)
    return data.project_exportable(scanned_specs(t).result, cols, items)


def validate_table_specs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    scanned = scanned_specs(t).result
    cols = harvest.harvest_columns(t.catalog_objects, t.catalog_columns)
    items = data.explode_column_lists(t.export_table_specs)
    return data.validate_table_specs(scanned, items, data.configured_columns(scanned, cols)).result


def resolve_row_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    scanned = scanned_specs(t).result
    cols = harvest.harvest_columns(t.catalog_objects, t.catalog_columns)
    items = data.explode_column_lists(t.export_table_specs)
    exportable = data.project_exportable(scanned, cols, items)
    idx = harvest.harvest_indexes(t.catalog_objects, t.catalog_indexes)
    return data.resolve_row_order(scanned, items, idx, exportable).result


def mask_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    layout = _param_layout(t)
    types = {c.name: c.sql_type for c in layout.columns}
    return data.mask_columns(_param(t), layout.masked, types)


def encode_literals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    layout = _param_layout(t)
    return data.encode_literals(_bind(_param(t), layout), layout, keep=["entry_id"])


def encode_text_columns(spark: SparkSession, root: str) -> DataFrame:
    pv = Tables(spark, root).param_values
    return pv.select("entry_id", *[encode_text("param_text", m).alias(m)
                                   for m in ("single_line", "batch_safe", "plain")])


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    layout = _param_layout(t)
    return numbered_rows(_bind(_param(t), layout), layout).select("entry_id", "row_no")


def render_inserts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    layout = _param_layout(t)
    return insert_lines(_param(t), layout, keep=["entry_id"]).select("entry_id", "row_no", "line")


def check_row_cap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return data.check_row_cap({n: getattr(t, n) for n in CHECKED_TABLES}).result


def assemble_data_script(spark: SparkSession, root: str, rows_per_part: int = 10_000
                         ) -> DataFrame:
    t = Tables(spark, root)
    layout = _param_layout(t)
    pv = _param(t)
    lines = insert_lines(pv, layout)
    return data.assemble_data_script(lines, layout, pv.count(), rows_per_part)


def base_path_of(t: Tables, database: str, default_env: str = config.DEFAULT_ENV) -> str:
    rows = config.base_paths(t.export_databases, default_env).filter(
        F.col("database_name") == database).collect()
    if not rows:
        raise ValueError(f"database {database} is not in the allow-list")
    return rows[0].base_path


def export_table_data(spark: SparkSession, root: str, max_rows=data.DEFAULT_MAX_ROWS
                      ) -> DataFrame:
    t = Tables(spark, root)
    layout = _param_layout(t)
    database = PARAM_SPEC[0]
    return export_table(_param(t), layout, base_path_of(t, database), database,
                        max_rows).result


def export_keyless_table(spark: SparkSession, root: str) -> DataFrame:
    li = Tables(spark, root).lineitem
    layout = data.layout_from_schema(li, "dbo", "lineitem",
                                     order=[f.name for f in li.schema.fields])
    return insert_lines(li, layout).select("row_no", "line")


def config_table_scripts(t: Tables) -> Logged:
    """Data scripts of every configured table but the one that has a typed source of its own."""
    own = [F.lower(c) == name for c, name in zip(data.SPEC_KEY, PARAM_SPEC)]
    scanned = scanned_specs(t)
    others = scanned.result.filter(~(own[0] & own[1] & own[2]))
    items = data.explode_column_lists(t.export_table_specs)
    columns = data.configured_columns(
        others, harvest.harvest_columns(t.catalog_objects, t.catalog_columns))
    problems = data.validate_table_specs(others, items, columns)
    layouts = stored_rows.script_layouts(
        others, items, columns, harvest.harvest_indexes(t.catalog_objects, t.catalog_indexes),
        problems.result)
    checkpoint_dir(t.spark)
    scripts = stored_rows.table_scripts(t.user_table_rows, layouts.result.checkpoint(),
                                        config.online_targets(t.export_databases))
    return Logged(scripts, union_events(scanned.events, problems.events, layouts.events))


def export_config_tables(spark: SparkSession, root: str) -> DataFrame:
    return config_table_scripts(Tables(spark, root)).result
