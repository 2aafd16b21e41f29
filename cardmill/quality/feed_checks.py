"""Data quality checks for data that the customer feed rejects, misses, truncates or does not validate."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_if,
    date_add,
    left,
    length,
    min_by,
    substr,
    when,
)

from cardmill.codes import DEFAULT_RUN_DATE, FEED_LOOKBACK_DAYS
from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import daily_run_start, guess_date
from cardmill.functions.identifiers import (
    dialable_mobile,
    plain_name,
    unpunctuated_tax_id,
)
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import flag_exists
from cardmill.operators.shaping import conform_to_schema, project, union_by_name
from cardmill.plans.activity import parse_registration_dates
from cardmill.plans.contacts import top_phones, with_cities
from cardmill.plans.extracts import ExtractContext, run_extract, run_extracts
from cardmill.plans.feed import (
    FEED_EXTRACTS,
    QUARANTINE_SCHEMA,
    QUEUE_WIDTHS,
    bad_birth_date,
    bad_registration_time,
    bad_tax_id,
    filter_rejected,
    validate_new_customers,
)
from cardmill.sources.warehouse import Warehouse

# Source columns that the feed parses, mapped to the predicates it uses to detect invalid values.
PARSED_COLUMNS = {
    "registrations": {"dt_cadastro": bad_registration_time},
    "customer_master": {"dt_nascimento": bad_birth_date, "nu_cpf_cnpj": bad_tax_id},
}

# Maps each width-limited queue column to its source column.
TRUNCATED_COLUMNS = {
    "bairro": "nm_bairro",
    "cidade": "nm_cidade",
    "logradouro": "nm_logradouro",
}


def feed_input_validation(spark: SparkSession, source: str) -> DataFrame:
    """Count occurrences of each date and tax id that would quarantine a customer, ignoring the lookback window."""
    warehouse = Warehouse(spark, source)
    invalid = union_by_name(
        _find_invalid_values(warehouse.read(table), checks)
        for table, checks in PARSED_COLUMNS.items()
    )
    return aggregate_by(
        invalid,
        "column_name",
        "id_conta",
        col("value").alias("bad_value"),
        row_count=count("*"),
    )


def feed_input_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Suggest replacements for values that the feed can't parse but whose meaning is unambiguous.

    The suggestions are for fixing the source data. The feed itself never applies them.
    """
    is_tax_id = col("column_name") == "nu_cpf_cnpj"
    repaired = when(is_tax_id, unpunctuated_tax_id("bad_value")).otherwise(
        guess_date("bad_value").cast("string")
    )
    invalid = feed_input_validation(spark, source).drop("row_count")
    return invalid.withColumn("repaired", repaired).filter(all_not_null("repaired"))


def customer_feed_rejects(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry-run the feed for ``run_date`` and return the rows it would quarantine, with rejection reasons."""
    extracts = run_extracts(
        Warehouse(spark, source), FEED_EXTRACTS, ExtractContext(run_date)
    )
    return conform_to_schema(
        filter_rejected(validate_new_customers(extracts, run_date)), QUARANTINE_SCHEMA
    )


def width_overflow(spark: SparkSession, source: str) -> DataFrame:
    """Return address values that exceed the queue's column widths, split into their kept and truncated parts."""
    widths = {TRUNCATED_COLUMNS[name]: width for name, width in QUEUE_WIDTHS.items()}
    checks = dict.fromkeys(widths, lambda name: length(name) > widths[name])
    too_long = _find_invalid_values(
        Warehouse(spark, source).read("customer_master"), checks
    ).distinct()
    width = coalesce(
        *(when(col("column_name") == name, width) for name, width in widths.items())
    )
    return project(
        too_long,
        "id_conta",
        "column_name",
        full_length=length("value"),
        kept=left("value", width),
        lost=substr("value", width + 1),
    )


def displaced_phones(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts that have a valid mobile number, but not among the two phones selected by the feed.

    The feed ranks phones as strings, so an invalid value such as ``999`` can outrank a valid number. Punctuation
    and country codes are ignored when validating both selected and unselected numbers.
    """
    phones = run_extract(Warehouse(spark, source), "t_telefone")
    phone_columns = ("fone_celular_1", "fone_celular_2")
    has_mobile = all_not_null(coalesce(*map(dialable_mobile, phone_columns)))
    missing_mobile = (
        top_phones(phones).filter(~has_mobile).select("id_conta", *phone_columns)
    )
    valid_mobiles = project(
        phones, "id_conta", dialable=dialable_mobile("fone_celular")
    ).dropna()
    return missing_mobile.join(
        aggregate_by(valid_mobiles, "id_conta", dialable=F.max("dialable")), "id_conta"
    )


def city_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return addresses whose city matches none of the cities for their postal code, with a suggested city.

    The comparison ignores case, spacing and accents. ``cause`` is ``missing`` if the address has no city, and
    ``different`` otherwise. Postal codes outside every city's range can't be checked and are skipped.
    """
    warehouse = Warehouse(spark, source)
    address_columns = ("id_conta", "nu_cep", "nm_cidade")
    addresses = warehouse.read("customer_master").select(*address_columns).distinct()
    address_city, lookup_city = (
        collate(plain_name(name), "UNICODE_CI_AI") for name in ("nm_cidade", "cidade")
    )
    compared = aggregate_by(
        with_cities(addresses, run_extract(warehouse, "t_gecidade")).filter(
            all_not_null("seqcidade")
        ),
        *address_columns,
        seqcidade=F.min("seqcidade"),
        cidade=min_by("cidade", "seqcidade"),
        agreeing=count_if(address_city == lookup_city),
    )
    cause = when(address_city.isNull(), "missing").otherwise("different")
    return (
        compared.filter(col("agreeing") == 0)
        .drop("agreeing")
        .withColumn("cause", cause)
    )


def feed_coverage(
    spark: SparkSession, source: str, lookback_days: int = FEED_LOOKBACK_DAYS
) -> DataFrame:
    """Count accounts per registration date that are eligible for the feed or silently skipped, by reason.

    A registration is ``late`` if it was loaded after the start of the last run whose lookback covers its date.
    """
    warehouse = Warehouse(spark, source)
    registrations = aggregate_by(
        parse_registration_dates(warehouse.read("registrations")),
        "id_conta",
        "dtainclusao",
        loaded=F.min("dt_carga"),
    )
    registrations = flag_exists(
        registrations, warehouse.read("customer_master"), "id_conta", "has_master"
    )
    registrations = flag_exists(
        registrations, warehouse.read("phones"), "id_conta", "has_phone"
    )
    outcome = (
        when(
            col("loaded") >= daily_run_start(date_add("dtainclusao", lookback_days)),
            "late",
        )
        .when(col("has_master") == 0, "no_master")
        .when(col("has_phone") == 0, "no_phone")
        .otherwise("eligible")
    )
    return aggregate_by(
        registrations, "dtainclusao", outcome.alias("outcome"), accounts=count("*")
    )


def _find_invalid_values(
    df: DataFrame, checks: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """Return ``(id_conta, column_name, value)`` for every value flagged by its column's check, in a single scan."""
    invalid = project(
        df,
        "id_conta",
        **{name: when(check(name), col(name)) for name, check in checks.items()},
    )
    return invalid.unpivot("id_conta", list(checks), "column_name", "value").filter(
        all_not_null("value")
    )
