"""SQL builders for constant arrays and binary search over them."""

import json
from collections.abc import Sequence


def array_literal_sql(numbers: Sequence, data_type: str) -> str:
    """Return SQL for a nested list of numbers, of any length, as one ``data_type`` constant."""
    return f"from_json('{json.dumps(numbers, separators=(',', ':'))}', '{data_type}')"


def binary_search_sql(
    value: str, boundaries: Sequence, data_type: str, output_col: str
) -> list[str]:
    """Return select expressions ending in ``output_col``, the count of boundaries below ``value``.

    ``boundaries`` must be sorted ascending and have the SQL type ``data_type``. Each search step
    computes one bit of the count from only the boundaries relevant to that bit, so the search
    compiles to straight-line code.
    """
    select_exprs, index = [f"{value} AS _sought"], "0"
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = array_literal_sql(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], f"array<{data_type}>"
        )
        select_exprs.append(
            f"2 * {index} + IF(get({pivots}, {index}) < _sought, 1, 0) AS _bit{bit}"
        )
        index = f"_bit{bit}"
    return [*select_exprs, f"{index} AS {output_col}"]
