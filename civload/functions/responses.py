"""Response envelopes: typed parsing of JSON and SOAP bodies and flattening of their record lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT_FIELD = "_corrupt_record"

# Fields of one employee record in the employee web service, in service order.
EMPLOYEE_FIELDS = [
    "nip", "nama", "gelar_depan", "gelar_belakang", "tempat_lahir", "tanggal_lahir",
    "jenis_kelamin", "golongan", "pendidikan_terakhir", "unit", "kode_unit", "kode_unit_lama",
    "kantor", "kode_kantor", "kode_kantor_lama", "jabatan_struktural", "tmt_jabatan_struktural",
    "jabatan_fungsional", "tmt_jabatan_fungsional", "tmt_cpns", "tmt_pns",
]
EMPLOYEE_LIST = "dataPegawaiPerKantor"

# Text fields of one training record, and its one numeric field.
TRAINING_FIELDS = [
    "nip", "kursus", "mulai", "selesai", "tahun", "lama", "lokasi", "keterangan", "kelompok", "sektor",
]
TRAINING_NUMERIC_FIELDS = ["jam_pelajaran"]
TRAINING_LIST = "diklatPerPegawaiPerKantor"

# Fields of one office item in the SOAP office listing, and the XML element names around it.
OFFICE_FIELDS = ["kode_unit", "nama_kantor", "kode_kantor"]
OFFICE_RESPONSE_ELEMENT = "get_list_data_kantorResponse"
OFFICE_ITEM_ELEMENT = "return"

FOUND_STATUS = "1"


def record_struct(fields: list[str]) -> StructType:
    """Record fields, all read as text: text takes any JSON value, so one odd value never makes the
    reader give up a whole body."""
    return StructType([StructField(n, StringType()) for n in fields])


def whole_number(value: Column) -> Column:
    """Text of a whole number as a number; other text ('', '4.5', 'many') is NULL."""
    return value.try_cast("bigint")


def json_envelope_schema(list_field: str, record) -> StructType:
    """{status: {statusCode, message}, <list_field>: [record]} plus a corrupt-record field."""
    return StructType([
        StructField("status", StructType([
            StructField("statusCode", StringType()),
            StructField("message", StringType()),
        ])),
        StructField(list_field, ArrayType(record)),
        StructField(CORRUPT_FIELD, StringType()),
    ])


def parse_json_response(body: Column, schema: StructType) -> Column:
    """JSON text to the typed envelope. A number in statusCode is read as its text, so 1 gives '1'.

    The reader stops after the first value of a text, so bodies are read as the elements of an array: one that
    holds two objects in a row, or an object and an error page, gives NULL like any other text that is not one
    JSON object. A part of another shape than declared is NULL."""
    ends_as_object = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    found = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(schema), {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"})
    # A lambda, so that the array is parsed once for both its length and its element.
    return F.when(ends_as_object, F.get(F.get(F.filter(F.array(found), lambda values: F.size(values) == 1), F.lit(0)), F.lit(0)))


def envelope_is_corrupt(body: Column, envelope: Column) -> Column:
    """NULL body, text that is not JSON of the declared shape, or an object without a status object."""
    return body.isNull() | envelope.isNull() | envelope[CORRUPT_FIELD].isNotNull() | envelope["status"].isNull()


def envelope_is_found(body: Column, envelope: Column) -> Column:
    return ~envelope_is_corrupt(body, envelope) & (envelope["status"]["statusCode"] == F.lit(FOUND_STATUS))


def soap_envelope_schema(
    item_fields: list[str] = OFFICE_FIELDS,
    response_element: str = OFFICE_RESPONSE_ELEMENT,
    item_element: str = OFFICE_ITEM_ELEMENT,
) -> StructType:
    """Envelope/Body/<response>/<item>* with text children, plus the fault string and a corrupt field."""
    item = StructType([StructField(n, StringType()) for n in item_fields])
    return StructType([
        StructField("Body", StructType([
            StructField(response_element, StructType([StructField(item_element, ArrayType(item))])),
            StructField("Fault", StructType([
                StructField("faultcode", StringType()),
                StructField("faultstring", StringType()),
            ])),
        ])),
        StructField(CORRUPT_FIELD, StringType()),
    ])


def parse_soap_response(body: Column, schema: StructType) -> Column:
    """SOAP XML text to the typed envelope; namespace prefixes are ignored, entities decoded,
    text kept untrimmed, and a lone item reads as a list of one."""
    return F.from_xml(body, schema, {
        "mode": "PERMISSIVE",
        "ignoreNamespace": "true",
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": CORRUPT_FIELD,
    })


def explode_records(df: DataFrame, list_col: Column, keep: list[str]) -> DataFrame:
    """One row per list element with its 0-based position; empty and NULL lists give no rows."""
    return df.select(*[F.col(k) for k in keep], F.posexplode(list_col).alias("pos", "_rec")) \
        .select(*keep, F.col("pos").cast("int").alias("pos"), "_rec.*")


def rows_where(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """The given columns of rows satisfying ``cond``, produced by a generator instead of a
    filter. A filter on an expression of the parsed envelope would be pushed below the
    projection that parses the body and parse it a second time; a generator is not."""
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def status_filter(df: DataFrame, body_col: str = "body", env_col: str = "env") -> DataFrame:
    """Parsed responses whose status.statusCode is '1' (text or number); others are not found."""
    return rows_where(df, envelope_is_found(F.col(body_col), F.col(env_col)), df.columns)


def extract_field(df: DataFrame, record_col: str, name: str, alias: str | None = None) -> DataFrame:
    """One field of each record, duplicates kept; a missing field gives NULL."""
    return df.select(F.col(record_col).getField(name).alias(alias or name))
