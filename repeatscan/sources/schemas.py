"""Schemas for the twelve tables copied from the ordering system and for auxiliary tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
FLAG = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "requests": columns(
        id=INTEGER,
        uuid=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        dob=DATE,
        product_id=INTEGER,
        facility_id=INTEGER,
        created_at=INSTANT,
        accession_id=TEXT,
        requisition_number=TEXT,
        barcode=TEXT,
        order_flow=TEXT,
    ),
    "patches": columns(
        id=INTEGER,
        request_id=INTEGER,
        created_at=INSTANT,
        created_by_id=INTEGER,
        created_by_endpoint=TEXT,
        data=TEXT,
    ),
    "users": columns(id=INTEGER, email=TEXT),
    "products": columns(id=INTEGER, slug=TEXT, name=TEXT),
    "facilities": columns(id=INTEGER, external_id=TEXT, name=TEXT, emr_enabled_on=DATE),
    "external_ids": columns(object_id=INTEGER, type_id=INTEGER, external_id=TEXT),
    "object_types": columns(id=INTEGER, app_label=TEXT, model=TEXT),
    "facility_vendors": columns(facility_id=INTEGER, vendor_id=INTEGER),
    "emr_vendors": columns(id=INTEGER, name=TEXT),
    "lab_orders": columns(id=INTEGER, request_uuid=TEXT),
    "kits": columns(id=INTEGER, order_id=INTEGER),
    "samples": columns(kit_id=INTEGER),
}

# Columns that must be non-null for a record to be valid.
REQUIRED_COLUMNS = {
    **dict.fromkeys(SCHEMAS, ("id",)),
    "requests": ("id", "uuid", "created_at"),
    "patches": ("id", "request_id"),
    "external_ids": ("object_id", "type_id", "external_id"),
    "facility_vendors": ("facility_id",),
    "kits": ("id", "order_id"),
    "samples": ("kit_id",),
}

# Tables from outside the ordering system: row arrival times and manually filed charts.
SIDE_SCHEMAS = {
    "request_arrivals": columns(request_id=INTEGER, arrived_at=INSTANT),
    "patch_arrivals": columns(patch_id=INTEGER, arrived_at=INSTANT),
    "chart_audit": columns(request_id=INTEGER, chart_id=INTEGER),
}
ALL_SCHEMAS = SCHEMAS | SIDE_SCHEMAS
