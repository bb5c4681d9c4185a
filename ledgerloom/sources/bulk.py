"""Read the result files of CRM bulk jobs.

A bulk job returns a file of successful and one of failed records, as CSV text: ``sf__Id``, then
``sf__Created`` or ``sf__Error``, then the sent fields, in any order. The object's external-id field says
which record a row is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.crm import ACCOUNT, ACCOUNT_EXT_ID, INVOICE, INVOICE_EXT_ID, USAGE, USAGE_EXT_ID

EXTERNAL_ID_FIELD = {ACCOUNT: ACCOUNT_EXT_ID, USAGE: USAGE_EXT_ID, INVOICE: INVOICE_EXT_ID}

#: One CSV record: line breaks within quotes belong to it.
_RECORD = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'
#: One field of a record that ends in a comma.
_FIELD = r'((?:[^",]++|"(?:[^"]++|"")*+")*+),'


def _fields(record: str) -> F.Column:
    """The values of a CSV record, however many, without their quotes."""
    def unquoted(value: F.Column) -> F.Column:
        return F.when(value.startswith('"'), F.regexp_replace(F.regexp_extract(value, r'(?s)^"(.*)"\z', 1), '""', '"')).otherwise(value)

    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), F.lit(1)), unquoted)


def result_rows(bulk_results: DataFrame) -> DataFrame:
    """One row per record of each result file: ``file_id, row_no, job_id, entity, result, external_id,
    sf_id, sf_created, sf_error``; empty values are null."""
    records = F.regexp_extract_all("body", F.lit(_RECORD), F.lit(0))
    rows = (bulk_results.select("file_id", "job_id", "entity", "result", records.alias("records"))
            .select("file_id", "job_id", "entity", "result", F.get("records", 0).alias("head"), F.posexplode("records").alias("row_no", "record"))
            .where("row_no > 0").select("*", _fields("head").alias("names"), _fields("record").alias("values")))

    def value(name: F.Column) -> F.Column:
        found = F.get("values", F.array_position("names", name).cast("int") - 1)
        return F.when(found != "", found)

    id_field = F.create_map(*[F.lit(x) for pair in EXTERNAL_ID_FIELD.items() for x in pair])[F.col("entity")]
    return rows.select("file_id", "row_no", "job_id", "entity", "result", value(id_field).alias("external_id"),
                       value(F.lit("sf__Id")).alias("sf_id"), value(F.lit("sf__Created")).alias("sf_created"),
                       value(F.lit("sf__Error")).alias("sf_error"))
