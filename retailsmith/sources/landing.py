"""Landing CSV records -> bronze rows, bound by header name.

The landing area receives headered CSV files named
``<entity>_<yyyymmdd>_<node>_<nn>.csv``.  They arrive here as records:
(file_path, line_number, line, arrived_at), line 1 being the header and a
quoted field possibly holding line breaks.  Parsing is all built-in Spark:

* ``from_csv`` splits a record into fields (double-quote quoting, ``""``
  escapes a quote), as wide as the widest header of the entity;
* each file's header (``split`` on commas) is joined to its records by
  ``file_path`` and every column is fetched by its position *in that file's
  header*, so reordered and added columns bind by name;
* declared columns are typed with a strict pattern and ``try_cast``; a value
  that does not parse becomes NULL and its raw text goes to
  ``_rescued_data`` (JSON object column -> text), so the row survives;
* header columns that are not declared are added as text, so the table
  widens as sources add columns and earlier rows read NULL.

The set of distinct headers is the only thing read back to the driver, the
same metadata Spark's own schema inference reads; it is bounded by the
number of header variants, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared bronze columns and types per landing entity, in table order.
ENTITY_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "customers": [("CustomerID", "bigint"), ("FullName", "string"), ("Email", "string"),
                  ("Phone", "string"), ("City", "string"), ("Country", "string"), ("Segment", "string"),
                  ("SignupDate", "date"), ("CreatedAt", "timestamp"), ("UpdatedAt", "timestamp")],
    "products": [("ProductID", "bigint"), ("SKU", "string"), ("ProductName", "string"),
                 ("Category", "string"), ("Description", "string"), ("UnitPrice", "decimal(10,2)"),
                 ("Status", "string"), ("CreatedAt", "timestamp"), ("UpdatedAt", "timestamp")],
    "orders": [("OrderID", "bigint"), ("CustomerID", "bigint"), ("OrderDate", "timestamp"),
               ("Channel", "string"), ("Status", "string"), ("TotalAmount", "decimal(12,2)"),
               ("CreatedAt", "timestamp"), ("UpdatedAt", "timestamp")],
    "order_items": [("OrderItemID", "bigint"), ("OrderID", "bigint"), ("ProductID", "bigint"),
                    ("Quantity", "int"), ("UnitPrice", "decimal(10,2)"), ("CreatedAt", "timestamp")],
    "payments": [("PaymentID", "bigint"), ("OrderID", "bigint"), ("PaymentMethod", "string"),
                 ("Amount", "decimal(12,2)"), ("Status", "string"), ("PaymentDate", "timestamp"),
                 ("CreatedAt", "timestamp"), ("UpdatedAt", "timestamp")],
    "support_tickets": [("TicketID", "bigint"), ("CustomerID", "bigint"), ("Subject", "string"),
                        ("Body", "string"), ("Status", "string"), ("Priority", "string"),
                        ("CreatedAt", "timestamp"), ("UpdatedAt", "timestamp")],
}
AUDIT_COLUMNS = ["_rescued_data", "_source_file", "_line_number", "_ingested_at"]

# Text a value must match before it is cast to its declared type.
PATTERNS = {
    "bigint": r"^[+-]?[0-9]+$",
    "int": r"^[+-]?[0-9]+$",
    "decimal": r"^[+-]?[0-9]+(\.[0-9]{1,2})?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$",
}


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def entity_of(path: Column) -> Column:
    """The entity a landing file belongs to: its base name up to the first ``_<digit>``."""
    return F.regexp_extract(base_name(path), r"^(.*?)_[0-9]", 1)


def files_of(lines: DataFrame, entity: str) -> DataFrame:
    """Records of the files of one entity: ``<entity>_*.csv``."""
    name = base_name(F.col("file_path"))
    return lines.filter(name.startswith(f"{entity}_") & name.endswith(".csv"))


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def headers(lines: DataFrame) -> DataFrame:
    """(file_path, arrived_at, header array) from line 1 of each file."""
    return (lines.filter(F.col("line_number") == 1)
            .select("file_path", "arrived_at", F.split(_strip_cr(F.col("line")), ",").alias("header"))
            .dropDuplicates(["file_path"]))


def typed(raw: Column, type_name: str) -> Column:
    """Raw text -> declared type; NULL when the text does not fit."""
    if type_name == "string":
        return raw
    family = "decimal" if type_name.startswith("decimal") else type_name
    return F.when(raw.rlike(PATTERNS[family]), raw.try_cast(type_name))


def header_layout(file_headers: DataFrame, declared: list[str]) -> tuple[int, list[str]]:
    """Widest header and the undeclared columns in order of first appearance."""
    variants = (file_headers.groupBy("header").agg(F.min("arrived_at").alias("first"))
                .orderBy("first").collect())
    width = max([len(r["header"]) for r in variants], default=len(declared))
    extras: list[str] = []
    for r in variants:
        for name in r["header"]:
            if name not in declared and name not in extras and name:
                extras.append(name)
    return max(width, 1), extras


def header_fields(lines: DataFrame, file_headers: DataFrame, width: int) -> DataFrame:
    """(file_path, line_number, header, fields) of every record; ``width`` is that of the widest header."""
    text = _strip_cr(F.col("line"))
    schema = ", ".join(f"f{i} string" for i in range(width))
    records = (lines.filter((F.col("line_number") > 1) & (text != ""))
               .select("file_path", "line_number",
                       F.from_csv(text, schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("t")))
    fields = F.array(*[F.col(f"t.f{i}") for i in range(width)])
    return records.join(file_headers.select("file_path", "header"), "file_path").select(
        "file_path", "line_number", "header", fields.alias("fields"))


def parse_landing(lines: DataFrame, entity: str, ingested_at: Column | None = None,
                  select_by_name: bool = True) -> DataFrame:
    """Bronze rows of one entity from its landing records (batch or micro-batch).

    With ``select_by_name`` only files named ``<entity>_*.csv`` are taken;
    otherwise every record given belongs to the entity (a per-entity folder).
    """
    schema = ENTITY_SCHEMAS[entity]
    declared = [c for c, _ in schema]
    mine = files_of(lines, entity) if select_by_name else lines
    mine = mine.dropDuplicates(["file_path", "line_number"])
    file_headers = headers(mine)
    width, extras = header_layout(file_headers, declared)
    bound = header_fields(mine, file_headers, width)

    def raw_value(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.nullif(F.element_at(F.col("fields"), pos), F.lit("")))

    raws = {name: raw_value(name) for name in declared + extras}
    values = bound.select("file_path", "line_number", *[raws[n].alias(n) for n in declared + extras])
    out = []
    rescued = []
    for name, type_name in schema:
        v = typed(F.col(name), type_name)
        out.append(v.alias(name))
        if type_name != "string":
            rescued += [F.lit(name), F.when(F.col(name).isNotNull() & v.isNull(), F.col(name))]
    bag = F.map_filter(F.create_map(*rescued), lambda k, v: v.isNotNull()) if rescued else None
    rescued_json = (F.when(F.size(bag) > 0, F.to_json(bag)) if bag is not None
                    else F.lit(None).cast("string"))
    return values.select(*out, *[F.col(n) for n in extras],
                         rescued_json.alias("_rescued_data"),
                         F.col("file_path").alias("_source_file"),
                         F.col("line_number").cast("int").alias("_line_number"),
                         (ingested_at if ingested_at is not None else F.current_timestamp()).alias("_ingested_at"))


def landing_schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per entity and header column: files holding it, first arrival, positions."""
    h = headers(lines).withColumn("entity", entity_of(F.col("file_path")))
    totals = h.groupBy("entity").agg(F.count("*").alias("files_total"))
    cols = h.select("entity", "file_path", "arrived_at", F.posexplode("header").alias("pos", "column_name"))
    per = (cols.groupBy("entity", "column_name")
           .agg(F.count_distinct("file_path").alias("files_with"), F.min("arrived_at").alias("first_seen"),
                F.sort_array(F.collect_set((F.col("pos") + 1).cast("int"))).alias("positions")))
    return per.join(totals, "entity").select("entity", "column_name", "files_with", "files_total",
                                             "first_seen", "positions")


# What a value must match whole to count as a number; a code such as 0057 is text.
WHOLE = r"-?(0|[1-9][0-9]*)"
MOMENT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def landing_type_inference(lines: DataFrame) -> DataFrame:
    """The type that fits every value of each landing column, with how many values fit each type.

    A column with a single unfitting value is a STRING; the counts show how
    few there are.  All entities and files are read in one pass and counted
    before the shuffle.
    """
    entity = F.regexp_extract(base_name(F.col("file_path")), rf"^({'|'.join(ENTITY_SCHEMAS)})_.*\.csv$", 1)
    mine = lines.filter(entity != "").dropDuplicates(["file_path", "line_number"])
    file_headers = headers(mine)
    width = file_headers.agg(F.max(F.size("header"))).first()[0] or 1
    named = F.posexplode("header").alias("pos", "column_name")
    fields = (header_fields(mine, file_headers, width).select("file_path", "header", "fields", named)
              .filter(F.array_position("header", F.col("column_name")) == F.col("pos") + 1)
              .select("file_path", "column_name", F.nullif(F.col("fields")[F.col("pos")], F.lit("")).alias("v")))
    # Columns of files without records count too.
    unfilled = file_headers.select("file_path", F.explode("header").alias("column_name"), F.lit(None).cast("string").alias("v"))
    v = F.col("v")

    def fits(pattern: str) -> Column:
        return v.rlike(rf"\A(?:{pattern})\z")

    integer = fits(WHOLE) & v.try_cast("bigint").isNotNull()
    fraction = fits(WHOLE + r"\.[0-9]+") & (F.length(F.translate(v, "-.", "")) <= 38)
    counted = (fields.unionByName(unfilled).groupBy(entity.alias("entity"), "column_name")
               .agg(F.count("v").alias("filled"), F.count_if(integer).alias("integers"),
                    F.count_if(integer | fraction).alias("decimals"),
                    F.count_if(fits(r"[0-9]{4}-[0-9]{2}-[0-9]{2}") & v.try_cast("date").isNotNull()).alias("dates"),
                    F.count_if(fits(MOMENT) & F.substring(v, 1, 19).try_cast("timestamp").isNotNull()).alias("timestamps")))
    filled = F.col("filled")
    return counted.withColumn("inferred_type", F.when(filled == 0, "STRING").when(F.col("integers") == filled, "BIGINT")
                              .when(F.col("decimals") == filled, "DECIMAL").when(F.col("dates") == filled, "DATE")
                              .when(F.col("timestamps") == filled, "TIMESTAMP").otherwise("STRING"))
