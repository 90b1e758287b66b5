"""Table data export: exclude, mask, encode, order, number and assemble.

A table's data script is ``INSERT`` lines in a total, deterministic order.
Row numbers are global: the table is range-partitioned on the sort key,
sorted within partitions, materialised once in the checkpoint folder, and
numbered from per-partition counts. No step moves the whole table through
one partition, one task or the driver; only the table's schema (a few
dozen column descriptions) is read on the driver to build expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import CRLF, q, qq, single_line_literal
from ..functions.types import CHARACTER_TYPES, UNSORTABLE_TYPES
from .events import Logged, to_events

SPEC_KEY = ["database_name", "schema_name", "table_name"]
ROLES = ("order", "exclude", "mask")
DEFAULT_MAX_ROWS = 10_000

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
EXACT_TYPES = ("decimal", "numeric")
MONEY_TYPES = ("money", "smallmoney")
FLOAT_TYPES = ("float", "real")
DATETIME_TYPES = ("datetime", "datetime2", "smalldatetime")
QUOTED_TEXT_TYPES = ("datetimeoffset", "time", "uniqueidentifier")
BINARY_TYPES = ("binary", "varbinary", "image", "hierarchyid", "geometry", "geography",
                "timestamp", "rowversion")
NOT_EXPORTED_TYPES = ("timestamp", "rowversion")


def explode_column_lists(specs: DataFrame) -> DataFrame:
    """One row per non-blank comma piece of the order, exclude and mask lists."""
    lists = F.array(
        F.struct(F.lit("order").alias("role"), F.col("order_by_columns").alias("list")),
        F.struct(F.lit("exclude").alias("role"), F.col("exclude_columns").alias("list")),
        F.struct(F.lit("mask").alias("role"), F.col("mask_columns").alias("list")),
    )
    return (
        specs.select(*SPEC_KEY, F.inline(lists))
        .select(*SPEC_KEY, "role", F.posexplode(F.split(F.col("list"), ",", -1))
                .alias("pos", "piece"))
        .filter(F.trim(F.col("piece")) != "")
        .select(*SPEC_KEY, "role", (F.col("pos") + 1).cast("int").alias("ordinal"),
                F.trim(F.translate(F.col("piece"), "[]", "")).alias("column_name"))
    )


def _items(items: DataFrame, role: str) -> DataFrame:
    return items.filter(F.col("role") == role).select(
        *SPEC_KEY, F.lower("column_name").alias("name_l")).distinct()


def project_exportable(found: DataFrame, columns: DataFrame, items: DataFrame) -> DataFrame:
    """Exported columns of each found table, by column id, and whether each is masked.

    Computed, generated-always and rowversion columns are never exported;
    excluded names (ignoring case) are dropped; exclusion wins over masking.
    """
    cols = found.filter(F.col("found")).select(*SPEC_KEY, "object_id")
    joined = cols.join(columns, ["database_name", "object_id"]).filter(
        ~F.col("is_computed") & (F.col("generated_always_type") == 0)
        & ~F.coalesce(F.lower("system_type_name"), F.lit("")).isin(*NOT_EXPORTED_TYPES)
    ).withColumn("name_l", F.lower("column_name"))
    kept = joined.join(_items(items, "exclude"), SPEC_KEY + ["name_l"], "left_anti")
    masks = _items(items, "mask").withColumn("is_masked", F.lit(True))
    return kept.join(masks, SPEC_KEY + ["name_l"], "left").select(
        *SPEC_KEY, "column_id", "column_name", "system_type_name", "is_identity",
        F.coalesce(F.col("is_masked"), F.lit(False)).alias("is_masked"),
    )


def configured_columns(scanned: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns of the tables that were found for a spec, which are few of all columns."""
    found = scanned.filter(F.col("found")).select("database_name", "object_id")
    return columns.join(found, ["database_name", "object_id"], "left_semi")


def validate_table_specs(scanned: DataFrame, items: DataFrame, columns: DataFrame) -> Logged:
    """Configuration problems of table specs, found before any data is read.

    ``scanned`` is ``scan_tables`` output; ``items`` ``explode_column_lists``.
    """
    unknown_table = scanned.filter(~F.col("found")).select(
        *SPEC_KEY, F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("int").alias("ordinal"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit("unknown_table").alias("problem"))
    found_items = items.join(scanned.filter(F.col("found")).select(*SPEC_KEY, "object_id"),
                             SPEC_KEY).withColumn("name_l", F.lower("column_name"))
    table_cols = columns.select(
        "database_name", "object_id", F.lower("column_name").alias("name_l"), "is_nullable",
        F.lower("system_type_name").alias("sys_l"), F.lit(True).alias("_hit")).dropDuplicates(
        ["database_name", "object_id", "name_l"])
    checked = found_items.join(table_cols, ["database_name", "object_id", "name_l"], "left")
    out_cols = [*SPEC_KEY, "role", "ordinal", "column_name"]
    unknown_col = checked.filter(F.col("_hit").isNull()) \
        .select(*out_cols, F.lit("unknown_column").alias("problem"))
    w = Window.partitionBy(*SPEC_KEY, "role", "name_l").orderBy("ordinal")
    duplicate = items.join(scanned.select(*SPEC_KEY), SPEC_KEY, "left_semi") \
        .withColumn("name_l", F.lower("column_name")) \
        .withColumn("_n", F.row_number().over(w)).filter(F.col("_n") > 1) \
        .select(*out_cols, F.lit("duplicate").alias("problem"))
    mask_nn = checked.filter(
        (F.col("role") == "mask") & (F.col("is_nullable") == F.lit(False))
        & ~F.coalesce(F.col("sys_l"), F.lit("")).isin(*CHARACTER_TYPES)
    ).select(*out_cols, F.lit("mask_not_null").alias("problem"))
    problems = unknown_table.unionByName(unknown_col).unionByName(duplicate) \
        .unionByName(mask_nn)
    level = F.when(F.col("problem") == "unknown_column", "ERROR").otherwise("WARN")
    events = to_events(
        problems.filter(F.col("problem") != "duplicate"), level, F.col("database_name"),
        F.concat_ws("", F.lit("Table spec "), qq("schema_name", "table_name"), F.lit(": "),
                    F.col("problem"), F.coalesce(F.concat(F.lit(" "), F.col("role"),
                                                          F.lit(" item "), q("column_name")),
                                                 F.lit(""))))
    return Logged(problems, events)


def mask_columns(df: DataFrame, masked: list[str],
                 source_types: dict[str, str] | None = None) -> DataFrame:
    """Character columns become ``***`` (NULL included); all other masked columns NULL."""
    lowered = {m.lower() for m in masked}
    types = {k.lower(): v.lower() for k, v in (source_types or {}).items()}
    out = []
    for f in df.schema.fields:
        if f.name.lower() not in lowered:
            out.append(F.col(f.name))
            continue
        st = types.get(f.name.lower())
        is_char = st in CHARACTER_TYPES if st else isinstance(f.dataType, T.StringType)
        out.append((F.lit("***") if is_char else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def source_type_of(dtype: T.DataType) -> str:
    """The SQL type a Spark column stands for when no catalog type is known."""
    if isinstance(dtype, T.BooleanType):
        return "bit"
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return "smallint"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.DecimalType):
        return "decimal"
    if isinstance(dtype, T.FloatType):
        return "real"
    if isinstance(dtype, T.DoubleType):
        return "float"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "datetime2"
    if isinstance(dtype, T.BinaryType):
        return "varbinary"
    if isinstance(dtype, T.StringType):
        return "nvarchar"
    return "json"


def _iso_timestamp(c: Column, dtype: T.DataType) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff``; a time without zone never passes through a zone."""
    if not isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    text = F.replace(c.cast("string"), F.lit(" "), F.lit("T"))
    whole = F.substring_index(text, ".", 1)
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)) \
        .otherwise("")
    return F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0"))


def literal_expr(c: Column, sql_type: str, dtype: T.DataType) -> Column:
    """A locale-independent SQL literal for one cell; NULL gives the word NULL."""
    t = sql_type.lower()
    if t in INTEGER_TYPES:
        e = c.cast("string")
    elif t == "bit":
        e = c.cast("int").cast("string")
    elif t in MONEY_TYPES:
        e = (c if isinstance(dtype, T.DecimalType) else c.cast("decimal(19,4)")).cast("string")
    elif t in EXACT_TYPES:
        e = c.cast("string")
    elif t in FLOAT_TYPES:
        e = c.cast("double").cast("string")
    elif t == "date":
        e = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    elif t in DATETIME_TYPES and not isinstance(dtype, T.StringType):
        e = F.concat(F.lit("'"), _iso_timestamp(c, dtype), F.lit("'"))
    elif t in QUOTED_TEXT_TYPES or t in DATETIME_TYPES:
        e = F.concat(F.lit("'"), c.cast("string"), F.lit("'"))
    elif t in BINARY_TYPES:
        e = F.concat(F.lit("0x"), F.hex(c))
    elif t == "sql_variant":
        return single_line_literal(c.cast("string"))
    elif t == "json":
        return single_line_literal(F.to_json(c))
    else:
        return single_line_literal(c.cast("string"))
    return F.coalesce(e, F.lit("NULL"))


@dataclass
class ExportColumn:
    name: str
    sql_type: str
    is_identity: bool = False
    is_masked: bool = False


@dataclass
class ExportLayout:
    """What one table's data script holds: its exported columns and order."""

    schema_name: str
    table_name: str
    columns: list[ExportColumn]
    order: list[str] = field(default_factory=list)
    order_desc: list[bool] = field(default_factory=list)
    excluded: list[str] = field(default_factory=list)

    @property
    def target(self) -> str:
        return "[" + self.schema_name.replace("]", "]]") + "].[" + \
            self.table_name.replace("]", "]]") + "]"

    @property
    def has_identity(self) -> bool:
        return any(c.is_identity for c in self.columns)

    @property
    def masked(self) -> list[str]:
        return [c.name for c in self.columns if c.is_masked]


def layout_from_schema(df: DataFrame, schema_name: str, table_name: str,
                       order: list[str] | None = None) -> ExportLayout:
    """Layout for a table known only by its Spark schema (types from Spark types)."""
    cols = [ExportColumn(f.name, source_type_of(f.dataType)) for f in df.schema.fields]
    return ExportLayout(schema_name, table_name, cols, list(order or []),
                        [False] * len(order or []))


def encode_literals(df: DataFrame, layout: ExportLayout, keep: list[str] | None = None,
                    suffix: str = "_lit") -> DataFrame:
    """One ``<column>_lit`` per exported column, plus the ``keep`` columns unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    lits = [literal_expr(F.col(c.name), c.sql_type, types[c.name]).alias(c.name + suffix)
            for c in layout.columns]
    return df.select(*[F.col(k) for k in (keep or [])], *lits)


def insert_line(layout: ExportLayout, suffix: str = "_lit") -> Column:
    """``INSERT INTO [s].[t] ([a], [b]) VALUES (<a>, <b>);`` from literal columns."""
    names = ", ".join("[" + c.name.replace("]", "]]") + "]" for c in layout.columns)
    prefix = f"INSERT INTO {layout.target} ({names}) VALUES ("
    return F.concat(F.lit(prefix),
                    F.concat_ws(", ", *[F.col(c.name + suffix) for c in layout.columns]),
                    F.lit(");"))


def sort_columns(df: DataFrame, order: list[str], desc: list[bool] | None = None
                 ) -> list[Column]:
    """Explicit order first, then every other orderable column as a tie-break."""
    desc = desc or [False] * len(order)
    lowered = {o.lower() for o in order}
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    keys = []
    for name, d in zip(order, desc):
        c = F.col(by_lower.get(name.lower(), name))
        keys.append(c.desc_nulls_last() if d else c.asc_nulls_first())
    for f in df.schema.fields:
        if f.name.lower() in lowered or isinstance(f.dataType, T.MapType):
            continue
        keys.append(F.col(f.name).asc_nulls_first())
    return keys


def number_rows(df: DataFrame, order: list[Column], row_no: str = "row_no") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition sort.

    The input is range-partitioned and sorted within partitions; a
    monotonically increasing id then encodes (partition, position). That
    result is checkpointed, because range bounds come from sampling and a
    second evaluation must see the same partitions. Offsets are the running
    sum of per-partition counts, computed on the driver from one count per
    partition: the broadcast side is bounded by the partition count, not
    by the data.
    """
    from ..session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), 33)
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(tuple(r) for r in tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    table = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_part long, _off long")
    numbered = tagged.withColumn("_part", part).join(F.broadcast(table), "_part")
    return numbered.withColumn(row_no, (F.col("_off") + local + 1).cast("bigint")) \
        .drop("_rid", "_part", "_off")


def parse_max_rows(setting) -> int:
    """The row cap: an unset or unparsable setting means 10,000."""
    try:
        v = int(str(setting).strip())
    except (TypeError, ValueError):
        return DEFAULT_MAX_ROWS
    return v


def check_row_cap(tables: dict[str, DataFrame], max_rows=DEFAULT_MAX_ROWS) -> Logged:
    """Row count per table and whether it exceeds the cap (strictly)."""
    cap = parse_max_rows(max_rows)
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            (F.col("row_count") > cap).alias("skipped"))
        out = one if out is None else out.unionByName(one)
    events = to_events(
        out.filter("skipped"), "WARN", None,
        F.concat(F.lit("Table "), F.col("table_name"), F.lit(" has "),
                 F.col("row_count").cast("string"),
                 F.lit(f" rows, more than the cap of {cap}; its data is not exported.")))
    return Logged(out, events)


def script_header(layout: ExportLayout, row_count: Column, part: Column | None = None) -> Column:
    """Comment lines naming the table, its order, excluded and masked lists, row count."""
    def listed(xs):
        return ", ".join(xs) if xs else "(none)"
    order = ", ".join(n + (" DESC" if d else "") for n, d in zip(layout.order, layout.order_desc))
    parts = [
        F.lit(f"-- ConfigData: {layout.target}{CRLF}"),
        F.lit(f"-- Order: {order or '(none)'}{CRLF}"),
        F.lit(f"-- Excluded: {listed(layout.excluded)}{CRLF}"),
        F.lit(f"-- Masked: {listed(layout.masked)}{CRLF}"),
        F.concat(F.lit("-- Rows: "), row_count.cast("string"), F.lit(CRLF)),
    ]
    if part is not None:
        parts.append(F.concat(F.lit("-- Part: "), part.cast("string"), F.lit(CRLF)))
    parts.append(F.lit(f"-- Scripted deterministically; no time stamp.{CRLF}{CRLF}"))
    return F.concat(*parts)


def script_body(target: Column, has_identity: Column, part_no: Column, rows: Column) -> Column:
    """A part's statements: ``rows`` is its array of (row_no, line), part 1 empties the table."""
    def identity(state: str) -> Column:
        return F.when(has_identity, F.concat(F.lit("SET IDENTITY_INSERT "), target,
                                             F.lit(f" {state};{CRLF}"))).otherwise("")

    return F.concat(
        F.lit(f"SET NOCOUNT ON;{CRLF}"),
        F.when(part_no == 1, F.concat(F.lit("DELETE FROM "), target, F.lit(f";{CRLF}")))
        .otherwise(""),
        identity("ON"),
        F.array_join(F.transform(rows, lambda r: F.concat(r["line"], F.lit(CRLF))), ""),
        identity("OFF"), F.lit(f"GO{CRLF}"))


def assemble_data_script(lines: DataFrame, layout: ExportLayout, row_count: Column | int,
                         rows_per_part: int | None = None) -> DataFrame:
    """Assemble ``(row_no, line)`` into script parts of at most ``rows_per_part`` rows.

    With ``rows_per_part=None`` there is a single part. Part 1 carries the
    ``DELETE``; every part turns identity insert on and off around its own
    inserts and ends with ``GO``. An empty table still gets part 1.
    """
    spark = lines.sparkSession
    per = rows_per_part
    part_no = F.lit(1) if per is None else ((F.col("row_no") - 1) / per).cast("bigint") + 1
    grouped = lines.groupBy(part_no.cast("int").alias("part_no")).agg(
        F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no"),
        F.count(F.lit(1)).alias("insert_lines"),
        F.sort_array(F.collect_list(F.struct("row_no", "line"))).alias("_rows"))
    empty = spark.range(1).select(
        F.lit(1).alias("part_no"), F.lit(None).cast("bigint").alias("first_row_no"),
        F.lit(None).cast("bigint").alias("last_row_no"),
        F.lit(0).cast("bigint").alias("insert_lines"),
        F.array().cast(grouped.schema["_rows"].dataType).alias("_rows"))
    parts = grouped.unionByName(empty.join(grouped.select("part_no"), "part_no", "left_anti"))
    rc = row_count if isinstance(row_count, Column) else F.lit(row_count)
    content = F.concat(
        # a part states its own rows, so that a new row elsewhere leaves its text alone
        script_header(layout, rc) if per is None
        else script_header(layout, F.col("insert_lines"), F.col("part_no")),
        script_body(F.lit(layout.target), F.lit(layout.has_identity), F.col("part_no"),
                    F.col("_rows")),
    )
    return parts.select("part_no", F.col("first_row_no").cast("bigint"),
                        F.col("last_row_no").cast("bigint"),
                        F.col("insert_lines").cast("bigint"), content.alias("content"))


def skipped_script(layout: ExportLayout, row_count: Column, cap: int) -> Column:
    return F.concat(
        script_header(layout, row_count),
        F.concat(F.lit(f"-- Export skipped: more than {cap} rows.{CRLF}")),
    )


def scan_tables(specs: DataFrame, online: DataFrame, objects: DataFrame) -> Logged:
    """Match active specs of online targets to user tables (names ignoring case).

    ``online`` holds the online active targets. A spec whose table is not
    found keeps a row with ``found`` false and is reported as a WARN.
    """
    from .harvest import kept_objects

    targets = online.select(F.lower("database_name").alias("_db_l")).distinct()
    active = specs.filter(F.col("is_active")).select(*SPEC_KEY).withColumns({
        "_db_l": F.lower("database_name"), "_s_l": F.lower("schema_name"),
        "_t_l": F.lower("table_name")}).join(targets, "_db_l", "left_semi")
    tables = (
        kept_objects(objects.filter(F.col("object_type") == "U"), "schema_name", "object_name")
        .groupBy(F.lower("database_name").alias("_db_l"), F.lower("schema_name").alias("_s_l"),
                 F.lower("object_name").alias("_t_l"))
        .agg(F.min("object_id").alias("object_id"))
    )
    scanned = active.join(tables, ["_db_l", "_s_l", "_t_l"], "left").select(
        *SPEC_KEY, F.col("object_id").cast("bigint"),
        F.col("object_id").isNotNull().alias("found"))
    return Logged(scanned, missing_tables(scanned))


def missing_tables(scanned: DataFrame) -> DataFrame:
    """A WARN event for every spec whose table was not found."""
    return to_events(
        scanned.filter(~F.col("found")), "WARN", F.col("database_name"),
        F.concat(F.lit("Configured table "), qq("schema_name", "table_name"),
                 F.lit(" does not exist; it is skipped.")))


def resolve_row_order(scanned: DataFrame, items: DataFrame, indexes: DataFrame,
                      exportable: DataFrame) -> Logged:
    """Export order per found table: explicit list, else primary key, else all sortable.

    ``indexes`` is ``harvest_indexes`` output and ``exportable`` is
    ``project_exportable`` output. Tables ordered by all columns are
    reported as WARN events.
    """
    found = scanned.filter(F.col("found")).select(*SPEC_KEY, "object_id")
    explicit = items.filter(F.col("role") == "order").groupBy(*SPEC_KEY).agg(
        ordered_join_expr(q("column_name"), [F.col("ordinal")]).alias("_explicit"))
    pk_cols = indexes.filter(F.col("is_primary_key") & (F.col("key_ordinal") > 0)).select(
        "database_name", "object_id", "key_ordinal",
        F.concat(q("column_name"), F.when(F.col("is_descending"), F.lit(" DESC"))
                 .otherwise(F.lit(""))).alias("_k"))
    pk = found.join(pk_cols, ["database_name", "object_id"]).groupBy(*SPEC_KEY).agg(
        ordered_join_expr(F.col("_k"), [F.col("key_ordinal")]).alias("_pk"))
    sortable = exportable.filter(
        ~F.coalesce(F.lower("system_type_name"), F.lit("")).isin(*UNSORTABLE_TYPES)
    ).groupBy(*SPEC_KEY).agg(
        ordered_join_expr(q("column_name"), [F.col("column_id")]).alias("_all"))
    j = found.join(explicit, SPEC_KEY, "left").join(pk, SPEC_KEY, "left") \
        .join(sortable, SPEC_KEY, "left")
    out = j.select(
        *SPEC_KEY,
        F.coalesce("_explicit", "_pk", "_all").alias("order_by"),
        F.when(F.col("_explicit").isNotNull(), "explicit")
        .when(F.col("_pk").isNotNull(), "primary_key").otherwise("all_columns").alias("source"),
    )
    events = to_events(
        out.filter(F.col("source") == "all_columns"), "WARN", F.col("database_name"),
        F.concat(F.lit("Table "), qq("schema_name", "table_name"),
                 F.lit(" has no explicit order and no primary key; it is ordered by all "
                       "sortable columns.")))
    return Logged(out, events)


def ordered_join_expr(value: Column, order: list[Column], sep: str = ", ") -> Column:
    from ..functions.text import ordered_join

    return ordered_join(value, order, sep)


def part_digests(lines: DataFrame, key: str, rows_per_part: int) -> DataFrame:
    """Per part of ``rows_per_part`` rows: first and last key and a digest of its text."""
    part = ((F.col("row_no") - 1) / rows_per_part).cast("bigint") + 1
    return lines.groupBy(part.cast("int").alias("part_no")).agg(
        F.min(key).alias("first_key"), F.max(key).alias("last_key"),
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(
            F.struct("row_no", "line"))), lambda r: r["line"]), "\n"), 256).alias("digest"))


def changed_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Parts whose text differs between two exports (or that exist in only one)."""
    o = old.select("part_no", F.col("digest").alias("_old"))
    j = new.join(o, "part_no", "full_outer")
    return j.filter(~F.col("digest").eqNullSafe(F.col("_old"))).select(
        "part_no", F.col("first_key"), F.col("last_key"))
