"""The unique-visitor bitmap hash.

A user id maps to one bit of a ``bits``-wide bitmap by a polynomial hash of
its decimal text: start at 0 and, for each character, multiply by the seed
and add the character code, reducing modulo ``bits`` at every step.  Because
``bits`` is a power of two, reducing at every step gives the same value as
wrapping 64-bit arithmetic and masking at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bitmap width (2^29 bits, 64 MiB) and polynomial seed.
DEFAULT_BITS = 1 << 29
DEFAULT_SEED = 61


def bitmap_offset(user_id: Column, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> Column:
    """Bit offset of ``user_id`` in the unique-visitor bitmap."""
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a power of two")
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda acc, ch: F.pmod(acc * F.lit(seed) + F.ascii(ch), F.lit(bits)),
    )
