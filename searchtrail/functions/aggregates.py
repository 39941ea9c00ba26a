"""Aggregate and arithmetic helpers shared by the operators. All aggregates support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    col,
    collect_list,
    concat_ws,
    conv,
    flatten,
    isnotnull,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 3


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, avoiding the floating-point conversion of ``/``."""
    return call_function("div", dividend, lit(divisor))


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with a single bit set, at position ``bit_index`` modulo 64."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def first_non_null(value_col: str, order_col: str) -> Column:
    """Return the first non-null ``value_col`` in each group, ordered by ``order_col``."""
    return min_by(value_col, when(isnotnull(value_col), col(order_col)))


def concat_in_order(array: Column, order_col: str) -> Column:
    """Concatenate the arrays in each group, ordered by ``order_col``."""
    keyed_array = when(size(array) > 0, struct(order_col, array.alias("items")))
    return flatten(sort_array(collect_list(keyed_array))["items"])


def best_by(item_col: str, score: Column) -> Column:
    """Return the ``item_col`` value with the highest score in each group. Ties go to the smallest value."""
    return F.min(struct((-score).alias("loss"), item_col))[item_col]


def short_hash(text_col: str) -> Column:
    """Return a binary SHA-224 digest, a fixed-size surrogate for text that would otherwise repeat across rows."""
    return unhex(sha2(text_col, 224))


def set_fingerprint(member: Column) -> Column:
    """Compute an order-independent 180-bit fingerprint of a group of distinct strings.

    The fingerprint is the XOR of the members' truncated SHA-256 digests, so groups of any size can be
    compared in full without collecting them. To compare sequences, include each member's position in its string.
    """
    digest = sha2(member, 256)
    words = [
        conv(
            substring(digest, 1 + i * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        ).cast("long")
        for i in range(_FINGERPRINT_WORDS)
    ]
    return concat_ws("-", *(F.hex(bit_xor(word)) for word in words))
