"""Result files of bulk jobs, joined back to what was uploaded. All rows are made up for the test."""

from __future__ import annotations

from ledgerloom.operators import crm
from ledgerloom.sources.bulk import result_rows


def test_outcomes(spark):
    uploads = spark.createDataFrame([(k, 1, "Account", name) for k, name in enumerate(["a", "b", "c", "d", "e"])],
                                    "upload_id bigint, job_id bigint, entity string, external_id string")
    files = [
        (1, 1, "Account", "successful", 'Billing_Customer_Id__c,sf__Id,sf__Created\na,001,TRUE\nb,002,false\n"c",,true\n'),
        (2, 1, "Account", "failed", 'sf__Id,sf__Error,Billing_Customer_Id__c\n,"bad ""name"",\nsee log",b\n,,d\n'),
        (3, 2, "Account", "successful", "sf__Id,sf__Created,Billing_Customer_Id__c\n9,true,e\n"),
    ]
    results = spark.createDataFrame(files, "file_id bigint, job_id bigint, entity string, result string, body string")
    got = {r["external_id"]: (r["sf_id"], r["created"], r["success"], r["error"]) for r in crm.bulk_outcomes(uploads, result_rows(results)).collect()}
    assert got == {
        "a": ("001", True, True, None), "b": (None, False, False, 'bad "name",\nsee log'), "c": (None, True, True, None),
        "d": (None, False, False, None), "e": (None, False, False, "not processed")}


def test_wide_files_and_quoted_fields(spark):
    extra = ",".join(f"Field_{k}__c" for k in range(60))
    body = f'sf__Id,{extra},"sf__Created",Billing_Customer_Id__c\r\n001,{"," * 59}"a, ""b""",true,"x,\n""y"""\r\n002,{"," * 60}false,'
    results = spark.createDataFrame([(1, 1, "Account", "successful", body)], "file_id bigint, job_id bigint, entity string, result string, body string")
    assert [(r["sf_id"], r["sf_created"], r["external_id"]) for r in result_rows(results).collect()] == [("001", "true", 'x,\n"y"'), ("002", "false", None)]
