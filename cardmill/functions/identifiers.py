"""Parsing, validation and normalization of tax ids, phone numbers, postal codes, email addresses and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

from cardmill.functions.columns import ColumnOrName, as_column

# A tax id ends in two check digits. The 20-digit limit ensures that the remaining body fits in a bigint.
TAX_ID_PATTERN = r"\A[0-9]{0,20}\z"
NUM_CHECK_DIGITS = 2

# A full tax id has 11 digits for a person (CPF) or 14 for a company (CNPJ), optionally separated by punctuation.
FULL_TAX_ID_PATTERN = r"\A([0-9]{11}|[0-9]{14})\z"
TAX_ID_PUNCTUATION = r"[-./\s]"
PERSON_DIGITS, COMPANY_DIGITS = 11, 14

# Each check digit is derived from the sum of the preceding digits, weighted 2, 3, 4, ... from the right, modulo 11.
# For a company, the weights wrap around after 9.
CHECK_MODULUS = 11
COMPANY_WEIGHT_CYCLE = 8

# A mobile number is a two-digit area code followed by nine digits.
AREA_CODE_LENGTH = 2
MOBILE_LENGTH = 11
DIALABLE_MOBILE_PATTERN = "[1-9][0-9]{10}"
COUNTRY_CODE = "55"

POSTAL_NUMBER_PATTERN = r"\A[0-9]{1,8}\z"


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def is_tax_id(text: ColumnOrName) -> Column:
    """Return whether the string can be split as a tax id, or null for null input. Check digits aren't verified."""
    return as_column(text).rlike(TAX_ID_PATTERN)


def split_tax_id(text: ColumnOrName) -> tuple[Column, Column]:
    """Split a tax id into numeric body and check digits. An empty part is null; both are null for malformed input."""
    tax_id = as_column(text)
    body = left(tax_id, length(tax_id) - NUM_CHECK_DIGITS)
    check_digits = right(tax_id, lit(NUM_CHECK_DIGITS))
    is_valid = is_tax_id(tax_id)
    return when(is_valid, body.try_cast("bigint")), when(
        is_valid, check_digits.try_cast("bigint")
    )


def plain_tax_id(text: ColumnOrName) -> Column:
    """Canonicalize a tax id by removing non-digits and leading zeros. Return null if the result is empty."""
    return null_if_empty(ltrim(extract_digits(text), lit("0")))


def unpunctuated_tax_id(text: ColumnOrName) -> Column:
    """Strip punctuation from a tax id. Return null unless the result is exactly 11 or 14 digits."""
    stripped = regexp_replace(text, TAX_ID_PUNCTUATION, "")
    return when(stripped.rlike(FULL_TAX_ID_PATTERN), stripped)


def normalize_tax_id(text: ColumnOrName, is_company: Column) -> Column:
    """Strip dots, hyphens, slashes and spaces from a tax id and zero-pad it. Return null unless 1-14 digits remain."""
    stripped = translate(text, ".-/ ", "")
    width = when(
        is_company | (length(stripped) > PERSON_DIGITS), COMPANY_DIGITS
    ).otherwise(PERSON_DIGITS)
    return when(
        stripped.rlike(rf"\A[0-9]{{1,{COMPANY_DIGITS}}}\z"), lpad(stripped, width, "0")
    )


def expected_check_digits(padded_tax_id: ColumnOrName) -> Column:
    """Compute the two expected check digits of an 11- or 14-digit tax id."""

    def append_check_digit(body: Column, _: Column) -> Column:
        weight_cycle = when(
            length(body) > PERSON_DIGITS, COMPANY_WEIGHT_CYCLE
        ).otherwise(PERSON_DIGITS)
        reversed_digits = split(reverse(body), "").cast("array<int>")
        terms = transform(
            reversed_digits, lambda digit, index: digit * (2 + index % weight_cycle)
        )
        remainder = (
            aggregate(terms, lit(0), lambda acc, term: acc + term) % CHECK_MODULUS
        )
        return concat(
            body, ((CHECK_MODULUS - remainder) % CHECK_MODULUS % 10).cast("string")
        )

    body = left(padded_tax_id, length(padded_tax_id) - NUM_CHECK_DIGITS)
    return right(
        aggregate(lit([0] * NUM_CHECK_DIGITS), body, append_check_digit),
        lit(NUM_CHECK_DIGITS),
    )


def pseudonym(tax_id: ColumnOrName) -> Column:
    """Return the uppercase MD5 hash of a tax id. This masks the id, but can be reversed by enumerating tax ids."""
    return upper(md5(tax_id))


def split_phone(text: ColumnOrName) -> tuple[Column, Column]:
    """Split a phone into area code and number. Both are empty if it is null or too short for a mobile number."""
    phone = as_column(text)
    has_min_length = length(phone) >= MOBILE_LENGTH
    area_code = left(phone, lit(AREA_CODE_LENGTH))
    number = substr(phone, lit(AREA_CODE_LENGTH + 1))
    return when(has_min_length, area_code).otherwise(""), when(
        has_min_length, number
    ).otherwise("")


def is_dialable_mobile(text: ColumnOrName) -> Column:
    """Return whether a phone number is dialable as is: 11 digits with no leading zero."""
    return as_column(text).rlike(rf"\A{DIALABLE_MOBILE_PATTERN}\z")


def dialable_mobile(text: ColumnOrName) -> Column:
    """Strip non-digits and the country code from a phone number. Return null if the result isn't dialable."""
    return null_if_empty(
        regexp_extract(
            extract_digits(text),
            rf"\A(?:{COUNTRY_CODE})?({DIALABLE_MOBILE_PATTERN})\z",
            1,
        )
    )


def postal_number(text: ColumnOrName) -> Column:
    """Parse a postal code as an integer, ignoring hyphens. Return null unless the remaining string is 1-8 digits."""
    code = replace(as_column(text), lit("-"), lit(""))
    return when(code.rlike(POSTAL_NUMBER_PATTERN), code.try_cast("int"))


def plain_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Return null if it has no ``@``."""
    return when(as_column(text).contains("@"), lower(trim(text)))


def plain_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name and collapse repeated spaces, preserving accents. Return null if it is blank."""
    return null_if_empty(regexp_replace(lower(trim(text)), " {2,}", " "))
