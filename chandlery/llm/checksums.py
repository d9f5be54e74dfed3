"""Checksum and format validators that reject false positive number and address matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions.arrays import let


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn (mod 10) checksum, which doubles every second digit from the right."""

    def weight_digit(character: Column, index: Column) -> Column:
        weighted = character.try_cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(characters: Column) -> Column:
    """Check that the number is 1 modulo 97, with the letters A to Z mapped to 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(characters, ""), F.lit(0), update_remainder) == 1


def is_card_number(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn check digit."""
    return let(
        extract_digits(value), lambda d: F.length(d).between(12, 19) & passes_luhn(d)
    )


def is_iban(value: Column) -> Column:
    """Check for 15 to 34 characters that pass mod 97 once the first four are moved to the end."""

    def validate(compact: Column) -> Column:
        rotated = F.concat(F.substring(compact, 5, 30), F.substring(compact, 1, 4))
        return F.length(compact).between(15, 34) & passes_mod_97(rotated)

    return let(F.replace(value, F.lit(" ")), validate)


def is_phone_number(value: Column) -> Column:
    """Check for 9 to 15 digits, including the country code."""
    return F.length(extract_digits(value)).between(9, 15)


def is_ipv4(value: Column) -> Column:
    """Check that every octet is an integer no greater than 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_ipv6(value: Column) -> Column:
    """Check for eight groups, or three to seven groups with a single `::`."""
    n_groups = F.regexp_count(value, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return ((n_groups == 8) & (n_double_colons == 0)) | (
        n_groups.between(3, 7) & (n_double_colons == 1)
    )


def is_social_security_number(value: Column) -> Column:
    """Reject SSNs that are never issued: an all-zero field, area 666, or area 900 and above."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")
