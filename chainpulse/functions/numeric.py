"""Exact arithmetic on ETH amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def _wei_per_eth() -> Column:
    return F.lit(10**18).cast("decimal(19,0)")


def _eth_per_wei() -> Column:
    return F.lit(Decimal("1E-18")).cast("decimal(18,18)")


def to_wei(amount: Column) -> Column:
    """An ETH amount (decimal(38,18)) as an integer number of wei, decimal(38,0)."""
    return (amount * _wei_per_eth()).cast("decimal(38,0)")


def wei_to_eth(wei: Column) -> Column:
    """Integer wei back to ETH as decimal(38,18), exactly (up to 10^19 ETH).

    Whole ETH and the wei remainder are converted separately, so no step needs
    more than 38 digits.
    """
    rest = wei % _wei_per_eth()
    whole = (wei - rest) / _wei_per_eth()
    return whole.cast("decimal(37,18)") + (rest.cast("decimal(19,0)") * _eth_per_wei()).cast("decimal(37,18)")


def eth_times_count(amount: Column, count: Column) -> Column:
    """``amount x count`` as decimal(38,18), exactly.

    Spark would widen decimal(38,18) x bigint past 38 digits and then cut the
    scale to 6. Multiplying integer wei instead keeps every digit for any count
    a bigint holds, as long as the product stays under 10^19 ETH (beyond that
    the cast fails instead of losing digits).
    """
    return wei_to_eth(to_wei(amount) * count.cast("decimal(20,0)"))


def fee_ratio(fee: Column, count: Column) -> Column:
    """Fee per transaction as a double."""
    return fee.cast("double") / count
