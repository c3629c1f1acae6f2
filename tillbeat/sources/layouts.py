"""Schema definitions. A record's column order matches the field order of its delimited text line."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


CUSTOMERS = build_schema(
    customer_id=LONG,
    customer_fname=STRING,
    customer_lname=STRING,
    customer_email=STRING,
    customer_password=STRING,
    customer_street=STRING,
    customer_city=STRING,
    customer_state=STRING,
    customer_zipcode=STRING,
)

ORDERS = build_schema(
    order_id=LONG, order_date=STRING, order_customer_id=LONG, order_status=STRING
)

# Manually audited orders; found_odd is null while the audit is pending.
AUDITED_ORDERS = build_schema(ORDERS, found_odd=BOOLEAN)

ORDER_ITEMS = build_schema(
    order_item_id=LONG,
    order_item_order_id=LONG,
    order_item_product_id=LONG,
    order_item_quantity=INT,
    order_item_subtotal=DOUBLE,
    order_item_product_price=DOUBLE,
)

PRODUCTS = build_schema(
    product_id=LONG,
    product_category_id=STRING,
    product_name=STRING,
    product_description=STRING,
    product_price=FLOAT,
    product_image=STRING,
)

CATEGORIES = build_schema(
    category_id=LONG, category_department_id=LONG, category_name=STRING
)

DEPARTMENTS = build_schema(department_id=LONG, department_name=STRING)

CRIMES = build_schema(
    crime_id=LONG,
    case_number=STRING,
    crime_date=STRING,
    block_name=STRING,
    offence_code=STRING,
    primary_type=STRING,
    crime_description=STRING,
    location_description=STRING,
    arrest=BOOLEAN,
    domestic=BOOLEAN,
    district=INT,
    x_coord=INT,
    y_coord=INT,
    updated_on=TIMESTAMP_NTZ,
)

# A delivery stored as one row per raw line; a higher line_id was delivered later.
LINES = build_schema(line_id=LONG, file_name=STRING, raw_line=STRING)

# The archive adds the 1-based line number within the source file and a digest of that file's content.
ARCHIVED_LINES = build_schema(LINES, line_no=LONG, file_digest=STRING)

# Lines from a text file are identified by file_name and line_no, lines from a line table by line_id.
REJECTED_LINES = build_schema(
    source_table=STRING,
    line_id=LONG,
    file_name=STRING,
    line_no=LONG,
    reason=STRING,
    bad_column=STRING,
    raw_line=STRING,
)
