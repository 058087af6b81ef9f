"""Exact, mergeable sums for computing the mean and population standard deviation.

Measurements are stored as decimals, so each has an unscaled integer value. Summing those
integers instead of floating-point values makes the statistics independent of partitioning and
lets partial sums be merged or subtracted without rounding error. The formulas are SQL strings
so that DataFrame operators and SQL views can share them.
"""

from dataclasses import dataclass

from aneroid.schemas import MEASUREMENT_TYPES, METRICS

# The product of two measurements needs up to 40 bits. Summing the high and low halves separately
# stays within fast 64-bit arithmetic for groups of up to eight trillion rows.
_HALF_BITS = 20


def unscaled_value_sql(value: str, scale: int) -> str:
    """Return SQL for the unscaled integer value of a decimal with the given ``scale``."""
    return f"bigint(rint(double({value}) * {10**scale}))"


def widen_decimal_sql(value: str) -> str:
    """Return SQL that casts an integer to the widest decimal type for exact multiplication."""
    return f"CAST({value} AS DECIMAL(38, 0))"


def product_terms(name: str, left: str, right: str) -> dict[str, str]:
    """Split ``left * right`` into high and low per-row terms that can be summed exactly."""
    return {
        f"{name}_high": f"shiftright({left} * {right}, {_HALF_BITS})",
        f"{name}_low": f"(({left} * {right}) & {2**_HALF_BITS - 1})",
    }


def scatter_sql(count: str, product: str, left_sum: str, right_sum: str) -> str:
    """Return SQL for the exact covariance times ``count ** 2``, from summed :func:`product_terms`."""
    product_sum = (
        f"({widen_decimal_sql(f'{product}_high')} * {2**_HALF_BITS} + {product}_low)"
    )
    return f"({product_sum} * {count} - {widen_decimal_sql(left_sum)} * {right_sum})"


@dataclass(frozen=True)
class Moments:
    """Moment sums for a decimal ``value`` with the given ``scale``, prefixed with ``name``."""

    name: str
    value: str
    scale: int

    @property
    def terms(self) -> dict[str, str]:
        """The per-row SQL term for each sum. Null values do not contribute."""
        unscaled = unscaled_value_sql(self.value, self.scale)
        return {
            f"{self.name}_n": f"bigint({self.value} IS NOT NULL)",
            f"{self.name}_sum": unscaled,
            **product_terms(f"{self.name}_sq", unscaled, unscaled),
        }

    @property
    def mean(self) -> str:
        """SQL for the mean, computed from the sums; null if the count is zero."""
        return f"double({self.name}_sum) / {self._divisor}"

    @property
    def deviation(self) -> str:
        """SQL for the population standard deviation, from the sums; null if the count is zero."""
        sum_col = f"{self.name}_sum"
        scatter = scatter_sql(f"{self.name}_n", f"{self.name}_sq", sum_col, sum_col)
        return f"sqrt(double({scatter})) / {self._divisor}"

    @property
    def _divisor(self) -> str:
        return f"(double(nullif({self.name}_n, 0)) * {10**self.scale})"


METRIC_MOMENTS = [
    Moments(metric, column, MEASUREMENT_TYPES[column].scale)
    for metric, column in METRICS.items()
]

# Per-reading terms that are summed to compute the six summary statistics.
METRIC_TERMS = {"row_count": "1L"} | {
    name: term for moments in METRIC_MOMENTS for name, term in moments.terms.items()
}
METRIC_SUM_FIELDS = ", ".join(f"{name} bigint" for name in METRIC_TERMS)
STATISTIC_FIELDS = "row_count bigint, " + ", ".join(
    f"{metric}_avg double, {metric}_dev double" for metric in METRICS
)


def sums_sql(terms: dict[str, str]) -> list[str]:
    """Return an aliased SQL ``sum`` expression for each term."""
    return [f"sum({term}) AS {name}" for name, term in terms.items()]


def statistics_sql(stddev_suffix: str = "dev") -> list[str]:
    """Return SQL that computes ``<metric>_avg`` and ``<metric>_<stddev_suffix>`` from the sums."""
    return [
        statistic
        for moments in METRIC_MOMENTS
        for statistic in (
            f"{moments.mean} AS {moments.name}_avg",
            f"{moments.deviation} AS {moments.name}_{stddev_suffix}",
        )
    ]
