"""Codecs for wide-column store cell values: big-endian numbers, UTF-8 text and posting payloads."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName, as_column

PAYLOAD_SEPARATOR = "##"
RANK_PATTERN = r"\A[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?\z"

# IEEE 754 double layout: 1 sign bit, 11 exponent bits and 52 fraction bits.
FRACTION_BITS = 52
EXPONENT_MASK = 0x7FF
EXPONENT_BIAS = 1023
SIGN_BIT = -(1 << 63)
INFINITY_BITS = EXPONENT_MASK << FRACTION_BITS
NAN_BITS = INFINITY_BITS | 1 << (FRACTION_BITS - 1)


def encode_text(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(value: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_valid_text(value: Column) -> Column:
    """Decode UTF-8 bytes, returning null if any sequence is invalid."""
    return F.try_validate_utf8(value.cast("string"))


def encode_int(number: Column) -> Column:
    """Encode a signed integer as 4 bytes."""
    return F.substring(_long_to_bytes(number), 5, 4)


def decode_int(value: Column) -> Column:
    """Decode 4 bytes as a signed integer, returning null for any other length."""
    sign_extended = F.shiftright(F.shiftleft(_bytes_to_long(value, 4), 32), 32)
    return sign_extended.cast("int")


def encode_double(number: Column) -> Column:
    """Encode a double as 8 bytes. Scaling by powers of two is exact, so this is lossless."""
    abs_value = F.abs(number)
    # log2 can be slightly inexact, so round to the nearest exponent and then correct it.
    nearest_exponent = F.coalesce(F.rint(F.log2(abs_value)), F.lit(-EXPONENT_BIAS))
    exponent = F.greatest(
        nearest_exponent - (F.pow(2.0, nearest_exponent) > abs_value).cast("int"),
        F.lit(1 - EXPONENT_BIAS),
    )
    significand = (abs_value / F.pow(2.0, exponent - FRACTION_BITS)).cast("long")
    # The significand's leading 1, which subnormal numbers lack, carries into the exponent.
    finite_bits = (
        F.shiftleft(exponent.cast("long") + (EXPONENT_BIAS - 1), FRACTION_BITS)
        + significand
    )
    magnitude_bits = (
        F.when(F.isnan(number), NAN_BITS)
        .when(abs_value == math.inf, INFINITY_BITS)
        .otherwise(finite_bits)
    )
    is_negative = (number < 0) | (F.pow(number, -1.0) < 0)
    return _long_to_bytes(
        magnitude_bits.bitwiseOR(F.when(is_negative, SIGN_BIT).otherwise(0))
    )


def decode_double(value: Column) -> Column:
    """Decode 8 bytes as a double, returning null for any other length."""
    bits = _bytes_to_long(value, 8)
    exponent = F.shiftright(bits, FRACTION_BITS).bitwiseAND(EXPONENT_MASK)
    fraction = bits.bitwiseAND((1 << FRACTION_BITS) - 1)
    significand = fraction + F.when(exponent > 0, 1 << FRACTION_BITS).otherwise(0)
    scale = F.pow(2.0, F.greatest(exponent, F.lit(1)) - (EXPONENT_BIAS + FRACTION_BITS))
    magnitude = (
        F.when(exponent < EXPONENT_MASK, significand * scale)
        .when(fraction == 0, math.inf)
        .when(fraction > 0, math.nan)
    )
    return magnitude * F.when(bits < 0, -1.0).otherwise(1.0)


def posting_payload(
    rank: ColumnOrName, content: ColumnOrName, sep: str = PAYLOAD_SEPARATOR
) -> Column:
    """Build ``rank##content``, with the rank in fixed-point notation to six decimal places."""
    # Powers of the damping factor often fall exactly on a rounding tie at six decimal places.
    # Adding slightly more than 0.5 rounds them up regardless of floating-point error in the sum.
    scaled = as_column(rank) * 1e6 + 0.501
    digits = F.when(
        scaled < 2.0**63, F.format_string("%07d", F.floor(scaled))
    ).otherwise(F.format_string("%.0f", scaled))
    rank_text = F.overlay(digits, F.lit("."), F.length(digits) - 5, 0)
    return F.concat(rank_text, F.lit(sep), content)


def payload_rank(payload: Column, sep: str = PAYLOAD_SEPARATOR) -> Column:
    """Parse the rank before the first separator; null if it is missing, malformed or infinite."""
    prefix = F.substring_index(payload, sep, 1)
    number = F.when(
        payload.contains(sep) & prefix.rlike(RANK_PATTERN), prefix.try_cast("double")
    )
    return F.nullif(number, F.lit(math.inf))


def payload_content(payload: Column, sep: str = PAYLOAD_SEPARATOR) -> Column:
    """Return the content after the first separator."""
    return F.substr(payload, F.instr(payload, sep) + len(sep))


def _long_to_bytes(number: Column) -> Column:
    return F.unhex(F.lpad(F.hex(number.cast("long")), 16, "0"))


def _bytes_to_long(value: Column, num_bytes: int) -> Column:
    return F.when(
        F.length(value) == num_bytes, F.conv(F.hex(value), 16, -10).cast("long")
    )
