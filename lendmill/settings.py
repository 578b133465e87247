"""Run configuration: the run date, and the markets and tokens that need special handling."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


@dataclass(frozen=True)
class PriceSeries:
    """A primary price series, identified by chain and token address, or by symbol if ``chain`` is None."""

    chain: str | None
    token: str


@dataclass(frozen=True)
class SpikeRule:
    """A token whose price feed is known to spike, and the fallback series that replaces its bad daily quotes."""

    chain: str = "bnb"
    symbol: str = "xOrbBTC"
    ceiling: float = 1e6
    stand_in_chain: str = "bitcoin"
    stand_in_address: str = ZERO_ADDRESS


# Underlying symbols that are also priced from another token's series.
PRICE_PROXIES = {
    "wNimUSD": PriceSeries("arbitrum", "0xa1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1"),
    "xOrbBTC": PriceSeries(None, "BTC"),
    "orbBTC": PriceSeries(None, "BTC"),
    "loomETH": PriceSeries(None, "ETH"),
    "wTideETH": PriceSeries(None, "ETH"),
}


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs never read the system clock, so the same settings and input produce the same tables.

    The default dates match the sample tables. The CLI uses today as the run date.

    Attributes:
        run_date: The last day of every generated date range.
        history_start: The first day on which holder snapshots are taken.
        non_markets: Registry names that are not lending markets.
        default_pools: The default pool per chain, for markets with no pool in the registry.
        price_proxies: The proxy price series per underlying symbol.
        spike: The rule for correcting the known price spike.
        mispriced_tokens: Tokens whose secondary prices are wrong and never used.
        no_revenue_markets: Markets whose interest generates no protocol revenue.
        home_chain: The chain with dedicated sources; the only one with e-mode groups.
        market_incentive_pool: The home chain's pool that sets liquidation incentives per market.
        market_incentive_source: The source that reports those market-level incentives.
        multichain_source: The source that covers all chains.
    """

    run_date: date = date(2025, 4, 30)
    history_start: date = date(2025, 1, 1)
    non_markets: tuple[str, ...] = ("PEG",)
    default_pools: Mapping[str, str] = field(default_factory=lambda: {"base": "core"})
    price_proxies: Mapping[str, PriceSeries] = field(default_factory=PRICE_PROXIES.copy)
    spike: SpikeRule = SpikeRule()
    mispriced_tokens: tuple[str, ...] = ("0xb2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2",)
    no_revenue_markets: tuple[str, ...] = (
        "0xc3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3",
    )
    home_chain: str = "bnb"
    market_incentive_pool: str = "Core"
    market_incentive_source: str = "bnb_core"
    multichain_source: str = "multichain"

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy of these settings with ``overrides`` from a parsed JSON document applied.

        Addresses may be mixed-case, as shown by block explorers; they are lowercased to match the tables.
        """
        return replace(
            self,
            **{
                name: _PARSERS.get(name, str)(value)
                for name, value in overrides.items()
            },
        )


def _parse_addresses(values: list[str]) -> tuple[str, ...]:
    return tuple(value.lower() for value in values)


def _parse_price_series(chain: str | None, token: str) -> PriceSeries:
    return PriceSeries(chain, token if chain is None else token.lower())


def _parse_spike_rule(entry: Mapping[str, Any]) -> SpikeRule:
    rule = SpikeRule(**entry)
    return replace(rule, stand_in_address=rule.stand_in_address.lower())


_PARSERS = {
    "run_date": date.fromisoformat,
    "history_start": date.fromisoformat,
    "non_markets": tuple,
    "default_pools": dict,
    "price_proxies": lambda proxies: {
        symbol: _parse_price_series(**series) for symbol, series in proxies.items()
    },
    "spike": _parse_spike_rule,
    "mispriced_tokens": _parse_addresses,
    "no_revenue_markets": _parse_addresses,
}

DEFAULTS = Settings()
