"""Card-number protection: tokens, digests and masks.

The MD5 token is a join key, not protection: an unsalted hash over the small
space of valid card numbers can be reversed by enumeration.  Jobs drop the
clear number as soon as the token and mask exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import blank_to_null

# Characters kept in the clear at each end by the length-preserving mask.
KEEP_FIRST = 6
KEEP_LAST = 4


def card_token(pan: Column | str) -> Column:
    """Lower-case hex MD5 of the stripped card number; NULL for NULL or blank."""
    return F.md5(blank_to_null(pan))


def card_digest(pan: Column | str) -> Column:
    """Lower-case hex SHA-512 of the stripped card number; NULL for NULL or blank."""
    return F.sha2(blank_to_null(pan), 512)


def mask_pan(pan: Column | str, mask_char: str = "*") -> Column:
    """Keep the first 6 and last 4 characters and the length, mask the rest.

    Numbers of 10 characters or fewer are returned stripped but unmasked;
    NULL or blank numbers give NULL.
    """
    p = blank_to_null(pan)
    n = F.char_length(p)
    hidden = F.repeat(F.lit(mask_char), n - (KEEP_FIRST + KEEP_LAST))
    masked = F.concat(F.substring(p, 1, KEEP_FIRST), hidden, F.substring(p, -KEEP_LAST, KEEP_LAST))
    return F.when(n > KEEP_FIRST + KEEP_LAST, masked).otherwise(p)


def mask_pan_fixed(pan: Column | str, mask_char: str = "X") -> Column:
    """Characters 1-6, six mask characters, then characters 13-16 (as many as
    exist) of the stripped number; NULL for NULL or blank."""
    p = blank_to_null(pan)
    return F.concat(F.substring(p, 1, 6), F.lit(mask_char * 6), F.substring(p, 13, 4))
