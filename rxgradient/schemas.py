"""Explicit schemas for the input tables and for the stored tables that downstream jobs read.

Types are never inferred: drug codes have significant leading zeros, and monetary amounts are
decimals so that their sums do not depend on the order of addition.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 5)
MONEY_TOTAL = DecimalType(28, 5)


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRESCRIBING_RECORD = table(
    year_month=STRING,
    icb_name=STRING,
    icb_code=STRING,
    pco_name=STRING,
    practice_code=STRING,
    practice_name=STRING,
    address_1=STRING,
    address_2=STRING,
    address_3=STRING,
    address_4=STRING,
    postcode=STRING,
    bnf_chemical_substance_code=STRING,
    bnf_chemical_substance=STRING,
    bnf_chapter_plus_code=STRING,
    snomed_code=STRING,
    items=LONG,
    nic=MONEY,
    actual_cost=MONEY,
    quantity=DOUBLE,
)

PRESCRIBING = table(
    table(resource_name=STRING, published_at=TIMESTAMP), PRESCRIBING_RECORD
)

DEPRIVATION = table(
    fid=LONG,
    lsoa11cd=STRING,
    lsoa11nm=STRING,
    lad19cd=STRING,
    lad19nm=STRING,
    imd19=INT,
)

TREE_NODE = table(
    node=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_node=INT,
    right_node=INT,
    leaf_value=DOUBLE,
    cover=LONG,
)

MODEL_TREES = table(tree_id=LONG, nodes=ArrayType(TREE_NODE))

INPUT_SCHEMAS = {
    "prescribing": PRESCRIBING,
    "prescribing_files": table(
        file_id=LONG, resource_name=STRING, fetched_at=TIMESTAMP, content=BinaryType()
    ),
    "catalogue_responses": table(response_id=LONG, fetched_at=TIMESTAMP, body=STRING),
    "deprivation": DEPRIVATION,
    "area_crosswalk": table(lsoa11cd=STRING, lsoa21cd=STRING),
    "postcode_directory": table(pcds=STRING, lsoa21cd=STRING),
    "lookup_pages": table(
        page_id=LONG, layer=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "boundary_pages": table(page_id=LONG, fetched_at=TIMESTAMP, body=STRING),
    "sensor_files": table(file_name=STRING, fetched_at=TIMESTAMP, content=STRING),
    "air_fallback": table(
        station=STRING, pollutant=STRING, year=INT, month=INT, concentration=DOUBLE
    ),
    "model_trees": MODEL_TREES,
    "registered_patients": table(
        count_id=LONG,
        practice_code=STRING,
        year=INT,
        month=INT,
        patients=INT,
        published_at=TIMESTAMP,
    ),
}

# To handle schema drift, undeclared source columns are kept as name/value pairs in
# ``other_columns``, so months with different headers share one schema without data loss.
LANDED_PRESCRIBING = table(
    PRESCRIBING,
    file_id=LONG,
    other_columns=ArrayType(table(name=STRING, value=STRING)),
    month_key=STRING,
)

PRACTICES = table(
    organisation_code=STRING,
    name=STRING,
    address_1=STRING,
    address_2=STRING,
    address_3=STRING,
    address_4=STRING,
    postcode=STRING,
    icb_name=STRING,
    icb_code=STRING,
    pco_name=STRING,
    prescribing_rows=LONG,
)

BOUNDARIES = table(
    lsoa21cd=STRING, lsoa21nm=STRING, geometry_type=STRING, geometry=STRING
)

MONTHLY_PRESCRIBING = table(
    year=INT,
    month=INT,
    practice_code=STRING,
    practice_name=STRING,
    postcode=STRING,
    icb_name=STRING,
    icb_code=STRING,
    drug_category=STRING,
    items=LONG,
    nic=MONEY_TOTAL,
    actual_cost=MONEY_TOTAL,
    unique_substances=LONG,
)

MONTHLY_RATES = table(MONTHLY_PRESCRIBING, est_list_size=DOUBLE, items_per_1000=DOUBLE)

AIR_COLUMNS = table(
    mean_no2=DOUBLE, no2_synthetic=BOOLEAN, mean_pm25=DOUBLE, pm25_synthetic=BOOLEAN
)

FACTS = table(
    MONTHLY_RATES, table(lsoa21cd=STRING, imd19=INT, imd_quintile=INT), AIR_COLUMNS
)

PROXY_FACTS = table(
    MONTHLY_RATES,
    table(imd_quintile=INT, median_imd19=DOUBLE, lsoa21cd=STRING),
    AIR_COLUMNS,
)

QUINTILE_RATES = table(imd_quintile=INT, drug_category=STRING, avg_rate=DOUBLE)

PANELS = table(
    panel=STRING,
    drug_category=STRING,
    item=STRING,
    year=INT,
    month=INT,
    label=STRING,
    value=DOUBLE,
    band=INT,
    imd19=INT,
)
