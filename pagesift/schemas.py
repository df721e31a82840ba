"""Schemas of the files and tables shared between jobs."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaMismatch(Exception):
    """Raised when a DataFrame or file does not match the expected schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` with its columns in `schema` order. Raise SchemaMismatch if column names or types differ."""
    expected, actual = (
        {field.simpleString() for field in struct} for struct in (schema, df.schema)
    )
    if expected != actual:
        raise SchemaMismatch(
            f"Missing columns: {sorted(expected - actual)}; unexpected: {sorted(actual - expected)}"
        )
    return df.select(*schema.names)


def empty_parquet_file(schema: StructType) -> bytes:
    """Return a schema-only Parquet file, which distinguishes an empty table from one that was never written."""
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    return buffer.getvalue().to_pybytes()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


JSON_DOCS = _schema(
    source_file=StringType(), url=StringType(), text=StringType(), text_len=LongType()
)

PARSED_DOCS = _schema(
    line_id=LongType(),
    crawl_id=StringType(),
    source_file=StringType(),
    url=StringType(),
    text=StringType(),
    text_len=LongType(),
)

FINAL_DOCS = _schema(
    crawl_id=StringType(),
    crawl_date=DateType(),
    crawl_file_timestamp=TimestampType(),
    doc_id=LongType(),
    source_file=StringType(),
    domain=StringType(),
    url=StringType(),
    text=StringType(),
    text_len=LongType(),
    text_norm=StringType(),
    minhash_signature_json=StringType(),
    minhash_num_tables=IntegerType(),
    dedup_method=StringType(),
    record_status=StringType(),
)

DUPLICATE_AUDIT = _schema(
    crawl_id=StringType(),
    doc_id_a=LongType(),
    doc_id_b=LongType(),
    source_file_a=StringType(),
    source_file_b=StringType(),
    domain_a=StringType(),
    domain_b=StringType(),
    url_a=StringType(),
    url_b=StringType(),
    jaccard_distance=DoubleType(),
    jaccard_similarity=DoubleType(),
    match_rank=IntegerType(),
)

SKIPPED_FILES = _schema(
    crawl_id=StringType(), source_file=StringType(), damage=StringType()
)

INVALID_LINES = _schema(
    crawl_id=StringType(),
    line_id=LongType(),
    file_name=StringType(),
    json_line=StringType(),
)

RUN_REPORT = _schema(
    crawl_id=StringType(),
    section=StringType(),
    item_no=LongType(),
    item=StringType(),
    related=StringType(),
    count=LongType(),
    similarity=DoubleType(),
)

PREVIEWS = _schema(
    crawl_id=StringType(),
    listing=StringType(),
    list_rank=IntegerType(),
    listing_docs=LongType(),
    doc_id=LongType(),
    crawl_date=DateType(),
    source_file=StringType(),
    domain=StringType(),
    url=StringType(),
    preview=StringType(),
    jaccard_similarity=DoubleType(),
)
