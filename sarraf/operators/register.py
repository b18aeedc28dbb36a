"""Register of financial institutions and its code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.functions.rows import latest_per_key
from sarraf.functions.text import ticker_key
from sarraf.sources import payloads as P

# Register record fields kept, in output order, with their output names.
INSTITUTION_FIELDS = [("instituteType", "institute_type"), ("instituteKind", "institute_kind"),
                      ("seoRegisterNo", "seo_register_no"), ("webSite", "website"), ("name", "name"),
                      ("nationalId", "national_id"), ("ceo", "ceo"), ("ceoMobileNo", "ceo_mobile_no"),
                      ("state", "state"), ("aminName", "amin_name"), ("status", "status")]


def _records(payloads: DataFrame) -> DataFrame:
    fields = ", ".join(f"{f}:string" for f, _ in INSTITUTION_FIELDS)
    return P.json_records(P.of_feed(payloads, "institutions", ok_only=True), "data",
                          f"struct<{fields}>", ["payload_id"])


def institutions(payloads: DataFrame) -> DataFrame:
    """The register, all batches and pages, without internal ID columns; values pass through."""
    return _records(payloads).select(*[F.col(f"r.{f}").alias(a) for f, a in INSTITUTION_FIELDS])


# The register's code lists, each with the field that names the entry above it.
LOOKUPS = {"institute_types": None, "institute_kinds": "instituteTypeId", "cities": "provinceId", "provinces": None,
           "license_statuses": None, "activity_types": None}


def register_lookups(code_lists: DataFrame) -> DataFrame:
    """The register's six code lists: ``list``, ``id``, ``name``, ``parent_id`` and ``last_seen``.

    A kind's parent is its institute type, a city's its province.  Crawls
    fail, skip entries and rename them, so each entry is taken as it was seen
    last.  Names have Persian letters and single spaces.
    """
    good = P.of_feed(code_lists, tuple(LOOKUPS), ok_only=True).filter(P.is_json(F.col("body")))
    parents = F.coalesce(*[F.when(F.col("feed") == name, F.col(f"r.{field}")) for name, field in LOOKUPS.items() if field])
    entries = good.select("feed", "fetched_at", "payload_id", F.explode(F.from_json(
        "body", "array<struct<id: long, name: string, instituteTypeId: long, provinceId: long>>")).alias("r"))
    entries = entries.select(F.col("feed").alias("list"), "r.id", ticker_key(F.col("r.name")).alias("name"),
                             parents.alias("parent_id"), F.col("fetched_at").alias("last_seen"), "payload_id")
    return latest_per_key(entries.filter("id IS NOT NULL"), ["list", "id"], ["last_seen", "payload_id", "name"]).drop("payload_id")


STATIC_TYPES = {"IndustrialGroup": "industry_group", "PaperType": "paper_type"}


def static_dimensions(code_lists: DataFrame, instruments: DataFrame) -> DataFrame:
    """Paper types and industry groups: ``kind``, ``code``, ``name`` and how many instruments carry the code.

    Codes that only the static list or only instruments have are kept.  Each
    entry is taken as it was seen last.
    """
    good = P.of_feed(code_lists, "static_data", ok_only=True)
    kind = F.create_map(*[F.lit(x) for pair in STATIC_TYPES.items() for x in pair])
    listed = P.json_records(good, "staticData", "struct<code: string, name: string, type: string>", ["fetched_at", "payload_id"])
    listed = listed.select(kind[F.col("r.type")].alias("kind"), ticker_key(F.col("r.code")).alias("code"),
                           ticker_key(F.col("r.name")).alias("name"), "fetched_at", "payload_id").filter("kind IS NOT NULL AND code IS NOT NULL")
    listed = latest_per_key(listed, ["kind", "code"], ["fetched_at", "payload_id", "name"]).select("kind", "code", "name")
    used = instruments.select("ins_code", F.inline(F.array(
        F.struct(F.lit("paper_type").alias("kind"), ticker_key(F.col("paper_type")).alias("code")),
        F.struct(F.lit("industry_group").alias("kind"), ticker_key(F.col("industry_code")).alias("code"))))).filter("code IS NOT NULL")
    used = used.groupBy("kind", "code").agg(F.count_distinct("ins_code").alias("n_instruments"))
    return listed.join(used, ["kind", "code"], "full").select("kind", "code", "name", F.coalesce("n_instruments", F.lit(0)).alias("n_instruments"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_FIELDS_SQL = ", ".join(f'"{f}": "VARCHAR"' for f, _ in INSTITUTION_FIELDS)
_COLUMNS_SQL = ", ".join(f"r.{f} AS {a}" for f, a in INSTITUTION_FIELDS)

INSTITUTIONS_SQL = f"""
    SELECT {_COLUMNS_SQL} FROM (
        SELECT unnest(json_transform(body, '{{"data": [{{{_FIELDS_SQL}}}]}}').data) AS r
        FROM payloads WHERE feed = 'institutions' AND status = 200 AND body IS NOT NULL)"""
