"""Landed JSON documents: parsing with an evolving schema, rescue and flattening.

A document row holds the file path, its feed and the raw body. Bodies are
parsed with every leaf read as text, then each declared field is cast with
``try_cast``: a value that does not fit (a unit price written with a decimal
comma) becomes NULL and its raw text is kept in ``_rescued_data`` as a JSON
object. Fields that appear only in later documents are discovered from the
bodies themselves (a distributed scan of the object keys at every level) and
added as text columns, NULL for earlier documents. A body that is not a JSON
object is quarantined and absent from every output.

All work is per row (``from_json``, ``explode``); the only value brought to the
driver is the set of distinct field names, bounded by the document format.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESCUE = "_rescued_data"


@dataclass(frozen=True)
class Level:
    """One table inside a document: its declared fields and nested child arrays."""

    name: str
    fields: dict[str, str]
    children: dict[str, "Level"] = field(default_factory=dict)
    parent_keys: tuple[str, ...] = ()


# Purchase-order documents: header, lines, goods receipts and their lines.
PURCHASE_ORDER = Level(
    "purchase_order_headers",
    {
        "po_id": "bigint", "vendor_id": "bigint", "ship_to_location_id": "bigint", "order_date": "date",
        "expected_date": "date", "currency": "string", "status": "string", "last_update_dttm": "timestamp",
    },
    {
        "lines": Level(
            "purchase_order_lines",
            {
                "po_line_id": "bigint", "po_id": "bigint", "product_id": "bigint", "ordered_qty": "bigint",
                "uom_id": "bigint", "unit_price": "decimal(10,2)", "tax_rate": "decimal(5,2)",
                "due_date": "date", "status": "string",
            },
            parent_keys=("po_id",),
        ),
        "receipts": Level(
            "receipt_headers",
            {
                "grn_id": "bigint", "po_id": "bigint", "received_by_user_id": "bigint",
                "receipt_date": "date", "status": "string",
            },
            {
                "lines": Level(
                    "receipt_lines",
                    {
                        "grn_line_id": "bigint", "grn_id": "bigint", "po_line_id": "bigint",
                        "product_id": "bigint", "received_qty": "bigint", "rejected_qty": "bigint",
                    },
                    parent_keys=("po_id", "grn_id"),
                )
            },
            parent_keys=("po_id",),
        ),
    },
)

# Transfer documents: header, lines, warehouse shipments and their lines.
TRANSFER = Level(
    "transfer_headers",
    {
        "transfer_id": "bigint", "source_location_id": "bigint", "dest_location_id": "bigint",
        "created_at": "timestamp", "shipped_at": "timestamp", "received_at": "timestamp",
        "status": "string", "last_update_dttm": "timestamp",
    },
    {
        "lines": Level(
            "transfer_lines",
            {
                "transfer_line_id": "bigint", "transfer_id": "bigint", "product_id": "bigint",
                "qty": "bigint", "uom_id": "bigint",
            },
            parent_keys=("transfer_id",),
        ),
        "shipments": Level(
            "transfer_shipment_headers",
            {
                "shipment_id": "bigint", "warehouse_id": "bigint", "transfer_id": "bigint",
                "shipped_at": "timestamp", "status": "string",
            },
            {
                "lines": Level(
                    "transfer_shipment_lines",
                    {"shipment_line_id": "bigint", "shipment_id": "bigint", "product_id": "bigint", "qty": "bigint"},
                    parent_keys=("transfer_id", "shipment_id"),
                )
            },
            parent_keys=("transfer_id",),
        ),
    },
)

FEED_LEVELS = {"purchase_order": PURCHASE_ORDER, "transfer": TRANSFER}


def is_parseable(body: Column) -> Column:
    """True when the whole body is one JSON object, with nothing after it."""
    values = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.json_object_keys(body).isNotNull() & F.coalesce(values == 1, F.lit(False))


def landed_once(docs: DataFrame) -> DataFrame:
    """Each landing once: rows with the same path and landing time are copies of one landed file.

    A document re-sent under a new path is a separate landing and stays.
    Within a streaming micro-batch this is a batch de-duplication (copies
    arrive in the same landed file), so no streaming state builds up.
    """
    return docs.dropDuplicates(["doc_path", "landed_at"])


def quarantine(docs: DataFrame) -> DataFrame:
    """Documents whose body does not parse, with their path."""
    return landed_once(docs).where(~is_parseable(F.col("body"))).select("doc_path", "feed", "landed_at", "body")


def _discover(docs: DataFrame, level: Level) -> dict[str, list[str]]:
    """Field names present at each level of the documents, beyond the declared ones.

    One distributed pass: every object at every level contributes its keys,
    tagged by the level's path; the distinct (path, key) pairs are collected.
    """
    paths: list[tuple[str, Level]] = []

    def walk(prefix: str, lv: Level) -> None:
        paths.append((prefix, lv))
        for child_name, child in lv.children.items():
            walk(f"{prefix}.{child_name}" if prefix else child_name, child)

    walk("", level)
    text = docs.where(is_parseable(F.col("body"))).select(F.col("body").alias("o0"))
    frames = []
    # Objects at each level as JSON text, then their keys.
    objects = {"": text.select(F.col("o0").alias("obj"))}
    for prefix, lv in paths:
        here = objects[prefix]
        frames.append(here.select(F.lit(prefix).alias("level"), F.explode(F.json_object_keys("obj")).alias("key")))
        for child_name in lv.children:
            child_prefix = f"{prefix}.{child_name}" if prefix else child_name
            objects[child_prefix] = here.select(
                F.explode(F.from_json("obj", f"struct<{child_name}:array<string>>")[child_name]).alias("obj")
            )
    union = frames[0]
    for fr in frames[1:]:
        union = union.unionByName(fr)
    found: dict[str, list[str]] = {}
    for row in union.distinct().collect():
        found.setdefault(row["level"], []).append(row["key"])
    extras: dict[str, list[str]] = {}
    for prefix, lv in paths:
        known = set(lv.fields) | set(lv.children)
        extras[prefix] = sorted(k for k in found.get(prefix, []) if k not in known)
    return extras


@dataclass(frozen=True)
class DocumentSchema:
    """Declared fields plus discovered extra fields, per level."""

    level: Level
    extras: dict[str, list[str]]

    def text_type(self, lv: Level | None = None, prefix: str = "") -> str:
        lv = lv or self.level
        parts = [f"`{n}`:string" for n in lv.fields] + [f"`{n}`:string" for n in self.extras.get(prefix, [])]
        for child_name, child in lv.children.items():
            child_prefix = f"{prefix}.{child_name}" if prefix else child_name
            parts.append(f"`{child_name}`:array<{self.text_type(child, child_prefix)}>")
        return f"struct<{','.join(parts)}>"

    def tables(self) -> list[tuple[str, str, Level]]:
        out: list[tuple[str, str, Level]] = []

        def walk(prefix: str, lv: Level) -> None:
            out.append((prefix, lv.name, lv))
            for child_name, child in lv.children.items():
                walk(f"{prefix}.{child_name}" if prefix else child_name, child)

        walk("", self.level)
        return out


def infer_schema(docs: DataFrame, feed: str, discover: bool = True) -> DocumentSchema:
    """Declared fields of a feed, merged with the extra fields its documents carry when ``discover``.

    Discovery scans the bodies once; consumers that read only declared fields skip it.
    """
    level = FEED_LEVELS[feed]
    if not discover:
        return DocumentSchema(level, {})
    return DocumentSchema(level, _discover(docs.where(F.col("feed") == feed), level))


def _typed(obj: str, lv: Level, extras: list[str], skip: set[str]) -> list[Column]:
    """Declared fields cast to their types, extras as text, and the rescue column."""
    cols: list[Column] = []
    rescued = []
    for name, type_ in lv.fields.items():
        if name in skip:
            continue
        raw = F.col(f"{obj}.`{name}`")
        cast = raw if type_ == "string" else raw.try_cast(type_)
        cols.append(cast.alias(name))
        if type_ != "string":
            rescued.extend([F.lit(name), F.when(raw.isNotNull() & cast.isNull(), raw)])
    cols.extend(F.col(f"{obj}.`{name}`").alias(name) for name in extras)
    if rescued:
        kept = F.map_filter(F.create_map(*rescued), lambda k, v: v.isNotNull())
        cols.append(F.when(F.size(kept) > 0, F.to_json(kept)).alias(RESCUE))
    else:
        cols.append(F.lit(None).cast("string").alias(RESCUE))
    return cols


def flatten(docs: DataFrame, schema: DocumentSchema) -> dict[str, DataFrame]:
    """Every table of a feed's documents, each row with its document path.

    Works on batch and streaming frames alike. A document is identified by its
    path and landing time (two versions of one order can land the same day
    under one file name). Child rows carry their parents' ids (the parent's
    value wins over a child's own copy of the same id).
    Arrays that are empty or NULL give no child rows.
    """
    feed = [k for k, v in FEED_LEVELS.items() if v is schema.level][0]
    parsed = landed_once(docs).where((F.col("feed") == feed) & is_parseable(F.col("body"))).select(
        "doc_path", "landed_at", F.from_json("body", schema.text_type()).alias("d")
    )
    out: dict[str, DataFrame] = {}

    def walk(frame: DataFrame, obj: str, prefix: str, lv: Level, inherited: list[str]) -> None:
        typed = _typed(obj, lv, schema.extras.get(prefix, []), set(inherited))
        out[lv.name] = frame.select("doc_path", "landed_at", *inherited, *typed)
        for child_name, child in lv.children.items():
            child_prefix = f"{prefix}.{child_name}" if prefix else child_name
            keys = [k for k in child.parent_keys]
            carried = [F.col(k) for k in inherited] + [
                F.col(f"{obj}.`{k}`").try_cast(lv.fields[k]).alias(k) for k in keys if k not in inherited
            ]
            nxt = frame.select(
                "doc_path", "landed_at", *carried, F.explode(F.col(f"{obj}.`{child_name}`")).alias("c")
            )
            walk(nxt, "c", child_prefix, child, list(dict.fromkeys([*inherited, *keys])))

    walk(parsed, "d", "", schema.level, [])
    return out


def supply_tables(docs: DataFrame, discover: bool = True) -> dict[str, DataFrame]:
    """All eight flattened tables of purchase-order and transfer documents.

    With ``discover`` off, only declared fields are read (no extra scan).
    """
    tables: dict[str, DataFrame] = {}
    for feed in FEED_LEVELS:
        tables.update(flatten(docs, infer_schema(docs, feed, discover)))
    return tables
