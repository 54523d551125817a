"""Column expressions that validate candidate identifiers with checksums and format rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substring,
    transform,
    translate,
    when,
)

# Country codes by IBAN length, from the IBAN registry (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
IBAN_PATTERN = r"(?<!\w)(?=[A-Z]{{2}}[0-9]{{2}})(?:{})(?!\w)".format(
    "|".join(
        rf"(?:{countries})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
)

# Check letters for Spanish identity numbers, indexed by the number modulo 23.
_SPANISH_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum, ignoring non-digit characters."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                when(
                    index % 2 == 1, translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    terms = transform(reverse(_extract_characters(value, "[0-9]")), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def is_iban(value: Column) -> Column:
    """Check that the IBAN is 1 modulo 97 after moving its first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code >= 65, remainder * 100 + code - 55).otherwise(
                remainder * 10 + code - 48
            )
            % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return (
        aggregate(_extract_characters(rotated, "[A-Z0-9]"), lit(0), update_remainder)
        == 1
    )


def is_french_nir(value: Column) -> Column:
    """Check that the last two of the 15 digits equal 97 - (the first 13 digits modulo 97)."""
    digits = _extract_digits(value)
    return 97 - substring(digits, 1, 13).try_cast("long") % 97 == substring(
        digits, 14, 2
    ).try_cast("long")


def is_spanish_id(value: Column) -> Column:
    """Validate the check letter of a DNI or NIE, mapping the NIE prefix X, Y or Z to 0, 1 or 2."""
    number = translate(substring(value, 1, 8), "XYZ", "012").try_cast("int")
    return substring(lit(_SPANISH_LETTERS), number % 23 + 1, 1) == substring(
        value, -1, 1
    )


def is_us_ssn(value: Column) -> Column:
    """Check that the area, group and serial numbers are all in assignable ranges."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def is_international_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def is_ipv4(value: Column) -> Column:
    """Check that all four octets are at most 255. Leading zeros are allowed."""
    return value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")


def is_ipv6(value: Column) -> Column:
    """Check that the address has eight groups, or three to seven groups and a single ``::``."""
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit("::"))
    well_formed = ~value.rlike("[^:]{5}|:::|^:[^:]|[^:]:$")
    return well_formed & (
        (n_double_colons == 0) & (n_groups == 8)
        | (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_characters(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)
