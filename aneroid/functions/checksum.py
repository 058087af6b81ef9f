"""The 1-Wire CRC-8 checksum used to validate thermometer frames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# x^8 + x^5 + x^4 + 1, least significant bit first.
_POLYNOMIAL = 0x8C


def _crc_remainder(byte: int) -> int:
    for _ in range(8):
        byte = (byte >> 1) ^ (_POLYNOMIAL if byte & 1 else 0)
    return byte


def crc8(byte_values: Column) -> Column:
    """Compute the CRC-8 checksum of an array of byte values."""
    lookup_table = F.expr(
        f"array({', '.join(str(_crc_remainder(byte)) for byte in range(256))})"
    )
    return F.aggregate(
        byte_values,
        F.lit(0),
        lambda crc, byte: F.get(lookup_table, crc.bitwiseXOR(byte)),
    )
