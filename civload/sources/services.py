"""Requests to the three HR services, built as columns, and the fetch chain between them.

The office listing is a SOAP call per organisational unit; the employee and training lists
are REST GETs per office and per (office, employee). Endpoints, namespaces and credentials are
deployment settings, passed in; each request row carries what the transport needs (a SOAP
body or a URL), and each step lands its responses as a table named like the landing tables,
so the next step reads it with the same parsers as any landing table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civload.functions.text import request_url
from civload.sources.fetch import FetchPolicy, Transport, fetch_to_landing
from civload.sources.tables import table_path

# SOAP operation that lists the offices of a unit, and its single parameter.
OFFICE_OPERATION = "get_list_data_kantor"
OFFICE_PARAMETER = "kode_unit"
SOAP_ENVELOPE_NS = "http://schemas.xmlsoap.org/soap/envelope/"


def xml_escape(c: Column) -> Column:
    """Text safe inside an XML element: &, <, >, double and single quotes as entities."""
    out = F.regexp_replace(c, "&", "&amp;")
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.regexp_replace(out, ch, ent)
    return out


def soap_request_body(service_ns: str, value: Column, operation: str = OFFICE_OPERATION,
                      parameter: str = OFFICE_PARAMETER) -> Column:
    return F.concat(
        F.lit(f'<?xml version="1.0" encoding="UTF-8"?><soapenv:Envelope xmlns:soapenv="{SOAP_ENVELOPE_NS}" '
              f'xmlns:ws="{service_ns}"><soapenv:Body><ws:{operation}><{parameter}>'),
        xml_escape(value),
        F.lit(f"</{parameter}></ws:{operation}></soapenv:Body></soapenv:Envelope>"))


def office_requests(units: DataFrame, service_ns: str) -> DataFrame:
    """One SOAP request per unit code (column soap_body)."""
    return units.withColumn("soap_body", soap_request_body(service_ns, F.col("kode_unit")))


def employee_requests(offices: DataFrame, base_url: str) -> DataFrame:
    """One GET per (office, page): base + enc(kode_kantor) + '&page=' + page."""
    return offices.withColumn("url", request_url(base_url, F.col("kode_kantor"),
                                                 ("page", F.col("page").cast("string"))))


def training_requests(pairs: DataFrame, base_url: str) -> DataFrame:
    """One GET per (office, employee): base + enc(kode_kantor) + '&nip=' + enc(nip)."""
    return pairs.withColumn("url", request_url(base_url, F.col("kode_kantor"), ("nip", F.col("nip"))))


def fetch_offices(units: DataFrame, transport_factory: Callable[[], Transport], out_root: str, service_ns: str,
                  policy: FetchPolicy = FetchPolicy(), partitions: int | None = None) -> DataFrame:
    """Land one office listing per unit as ``<out_root>/office_responses.parquet``."""
    return fetch_to_landing(office_requests(units, service_ns), ["kode_unit"], transport_factory,
                            table_path(out_root, "office_responses"), policy, partitions)


def fetch_employees(offices: DataFrame, transport_factory: Callable[[], Transport], out_root: str, base_url: str,
                    policy: FetchPolicy = FetchPolicy(), partitions: int | None = None) -> DataFrame:
    """Land one employee list per (office, page) as ``<out_root>/employee_responses.parquet``;
    offices without a page column are asked for page 1."""
    if "page" not in offices.columns:
        offices = offices.withColumn("page", F.lit(1))
    return fetch_to_landing(employee_requests(offices, base_url), ["kode_kantor", "page"], transport_factory,
                            table_path(out_root, "employee_responses"), policy, partitions)


def fetch_training(pairs: DataFrame, transport_factory: Callable[[], Transport], out_root: str, base_url: str,
                   policy: FetchPolicy = FetchPolicy(), partitions: int | None = None) -> DataFrame:
    """Land one training list per (office, employee) as ``<out_root>/training_responses.parquet``."""
    return fetch_to_landing(training_requests(pairs, base_url), ["kode_kantor", "nip"], transport_factory,
                            table_path(out_root, "training_responses"), policy, partitions)
