"""Random low-cardinality source tables that frequently combine nulls, ties, duplicates and boundary values.

All data in this module is synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta

from lendmill.settings import DEFAULTS, ZERO_ADDRESS
from lendmill.sources.logs import EVENT_KINDS
from tests import rows
from tests.rows import MAX_RAW_AMOUNT, at, day, percent_to_mantissa

# Days before the start of history, around month boundaries, and around the run date (day 120).
DAY_NUMBERS = [-1, 1, 2, 5, 31, 32, 59, 60, 90, 91, *range(106, 123)]
SECOND_OFFSETS = [0, 0, 59, 60, 1_800, 1_801, 3_600, 3_601, 21_600, 86_399]
ACCOUNTS = [
    "0xann",
    "0xann",
    "0xann",
    "0xbob",
    "0xcy",
    "0xdee",
    "0xeve",
    ZERO_ADDRESS,
    None,
]
NO_REVENUE = DEFAULTS.no_revenue_markets[0]
MISPRICED = DEFAULTS.mispriced_tokens[0]
PROXY_TOKEN = DEFAULTS.price_proxies["wNimUSD"].token

MARKETS = [
    rows.make_market("0xm1", underlying_token_address="0xt1"),
    rows.make_market(
        "0xm1",
        underlying_token_address="0xt1",
        blockchain="base",
        pool=None,
        decimals=18,
    ),
    rows.make_market(
        "0xm2",
        underlying_token_address="0xt2",
        symbol="xOrbBTC",
        pool="ÉCLAIR ",
        deployment_date=day(5),
    ),
    rows.make_market("0xm3", underlying_token_address="0xt3", pool=None, decimals=None),
    rows.make_market("0xm3", underlying_token_address="0xt3", pool=None, decimals=None),
    rows.make_market(NO_REVENUE, underlying_token_address=MISPRICED, symbol="loomETH"),
    rows.make_market(
        "0xm4",
        underlying_token_address=PROXY_TOKEN,
        symbol="wNimUSD",
        blockchain="arbitrum",
    ),
    rows.make_market("0xm5", underlying_token_address="0xt1", vtoken="PEG"),
    rows.make_market("0xm6", underlying_token_address=None),
    rows.make_market("0xm7", underlying_token_address="0xt1", deployment_date=None),
    rows.make_market("0xm8", underlying_token_address="0xt1", vtoken=None),
    rows.make_market(
        None, underlying_token_address="0xt1", blockchain=None, symbol="orbBTC"
    ),
]
CONTRACTS = (
    [("bnb", "0xm1")] * 8
    + [("bnb", "0xm2")] * 3
    + [("bnb", "0xunlisted"), ("base", "0xm1")]
)
CONTRACTS += [
    (market["blockchain"], market["vtoken_contract_address"]) for market in MARKETS[:-1]
]
PRICE_SERIES = [
    ("bnb", "0xt1", "TOK"),
    ("base", "0xt1", None),
    ("bnb", "0xt2", "xOrbBTC"),
    ("bnb", "0xt3", "BTC"),
    ("bnb", None, "TOK"),
    ("arbitrum", PROXY_TOKEN, "wNimUSD"),
    ("bitcoin", ZERO_ADDRESS, "BTC"),
    (None, None, "BTC"),
    (None, "0xt1", "ETH"),
]


class EdgeCaseTableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "markets": MARKETS,
            "parameter_events": self.with_repeats(self.parameter_event, 150),
            "prices_day": self.daily_prices(),
            "prices_minute": self.with_repeats(self.minute_quote, 900),
            "lending_events": self.with_copies(self.lending_event, 700, "mintamount"),
            "accruals": self.with_copies(self.accrual, 300, "interestaccumulated"),
            "rate_calls": self.with_repeats(self.rate_call, 200),
            "token_transfers": self.with_copies(self.transfer, 400, "amount"),
            "liquidations": self.with_repeats(self.liquidation, 40),
            "fees_paid": self.with_repeats(self.fee, 30),
            "account_intervals": self.with_repeats(self.account_interval, 24),
            "account_events": self.with_repeats(self.account_event, 60),
        }

    def one_of(self, *values):
        return self.choice(values)

    def moment(self):
        return at(self.choice(DAY_NUMBERS), 0, self.choice(SECOND_OFFSETS))

    def raw(self) -> int | None:
        return self.one_of(
            None,
            0,
            -3,
            10**6,
            10**6,
            3 * 10**6,
            10**8,
            7 * 10**8,
            10**20 + 1,
            MAX_RAW_AMOUNT,
        )

    def place(self) -> dict:
        return dict(zip(["chain", "contract_address"], self.choice(CONTRACTS)))

    def log(self) -> dict:
        tx_hash = f"0xtx{self.randrange(25)}"
        block = self.randrange(40)
        event_key = {
            "evt_tx_hash": tx_hash,
            "tx_hash": tx_hash,
            "evt_index": self.randrange(60),
        }
        source = {
            "source_table": self.one_of("bnb_native", "bnb_delegate", "multichain")
        }
        ingestion = {
            "ingested_at": self.moment() + timedelta(microseconds=self.randrange(10**9))
        }
        return (
            self.place()
            | event_key
            | source
            | ingestion
            | {"evt_block_number": block, "block_number": block}
        )

    def with_repeats(self, make_row, count: int) -> list[dict]:
        records = [make_row() for _ in range(count)]
        return records + self.sample(records, count // 10)

    def with_copies(self, make_row, count: int, null_col: str) -> list[dict]:
        records = self.with_repeats(make_row, count)
        sampled = self.sample(records[:count], count // 5)
        late = [
            rows.make_redelivery(row, self.one_of(1, 300), source_table="bnb_delegate")
            for row in sampled[::2]
        ]
        return (
            records
            + late
            + [
                rows.make_redelivery(row, self.one_of(-1, 1), **{null_col: None})
                for row in sampled[1::2]
            ]
        )

    def parameter_event(self) -> dict:
        kind = self.one_of("reserve_factor", "seize_share", "comptroller", "incentive")
        log = self.log() | {"evt_index": self.randrange(2)}
        if kind == "comptroller":
            return rows.make_parameter_event(
                kind,
                at(self.one_of(1, 2, 31)),
                self.one_of("0xc1", "0xc1", "0xc2", None),
                **log,
            )
        if kind != "incentive":
            return rows.make_parameter_event(
                kind,
                self.moment(),
                self.one_of(None, 0, percent_to_mantissa(5), percent_to_mantissa(20)),
                **log,
            )
        log |= {
            "contract_address": self.one_of("0xc1", "0xc2"),
            "source_table": self.one_of(
                "bnb_core", "bnb_core", "multichain", "bnb_pool_1"
            ),
            "vtoken": self.one_of(None, "0xm1", "0xm2", "0xm3"),
            "poolid": self.one_of(None, 0, 2),
        }
        return rows.make_parameter_event(
            kind,
            self.moment(),
            self.one_of(None, percent_to_mantissa(105), percent_to_mantissa(110)),
            **log,
        )

    def price(self) -> float | None:
        return self.one_of(
            None, 0.0, 1e6, 2.1e6, *(self.uniform(1, 3) for _ in range(12))
        )

    def daily_prices(self) -> list[dict]:
        primary = [
            rows.daily_price(
                day_number,
                self.price(),
                blockchain=chain,
                contract_address=token,
                symbol=symbol,
            )
            for chain, token, symbol in PRICE_SERIES
            for day_number in DAY_NUMBERS
            for _ in range(self.one_of(0, 1, 1, 1, 1, 1, 1, 2))
        ]
        tokens = ("0xt3", MISPRICED, None)
        return primary + [
            rows.secondary_price(n, 1.1, contract_address=t)
            for t in tokens
            for n in (-1, 3, 119, 120)
        ]

    def minute_quote(self) -> dict:
        chain, token, symbol = self.choice(PRICE_SERIES + PRICE_SERIES[:3])
        minute = self.moment().replace(second=0)
        return rows.make_price_quote(
            minute,
            self.price(),
            blockchain=chain,
            contract_address=token,
            symbol=symbol,
        )

    def lending_event(self) -> dict:
        noise = {
            "minter": "0xstray",
            "borrower": "0xstray",
            "redeemamount": 5,
            "minttokens": 5,
            "accountborrows": 5,
        }
        kind = self.choice(list(EVENT_KINDS))
        account = self.choice(ACCOUNTS)
        event = noise | rows.make_event(
            kind,
            account,
            self.moment(),
            self.raw(),
            self.raw(),
            self.raw(),
            **self.log(),
        )
        return event | ({"evt_name": "Mint"} if self.random() < 0.02 else {})

    def accrual(self) -> dict:
        return rows.accrual(self.moment(), self.raw(), self.raw(), **self.log())

    def rate_call(self) -> dict:
        rate = self.one_of(
            None, 0, *(self.randrange(10**14, 3 * 10**14) for _ in range(6))
        )
        return rows.rate_call(
            self.choice(DAY_NUMBERS),
            rate,
            call_success=self.one_of(True, True, False, None),
            **self.log(),
        )

    def transfer(self) -> dict:
        log = self.log()
        sender, receiver = (
            self.choice([*ACCOUNTS, *[log["contract_address"]] * 3]) for _ in range(2)
        )
        return rows.transfer(
            sender,
            receiver,
            self.moment(),
            self.one_of(None, 0.0, -1.0, 0.25, 1.0, 7.0, 4096.0),
            **log,
        )

    def liquidation(self) -> dict:
        chain, market = self.choice([*CONTRACTS, ("bnb", None)])
        fee = self.one_of(None, 0.0, 1.5)
        return rows.liquidation(
            self.choice(ACCOUNTS),
            self.choice(DAY_NUMBERS),
            fee,
            chain=chain,
            vtoken_address=market,
        )

    def interval(self) -> tuple[str | None, int, int | None]:
        start = self.choice(DAY_NUMBERS)
        return (
            self.choice(ACCOUNTS),
            start,
            self.one_of(None, start - 1, start, start + 1, start + 4, start + 30),
        )

    def fee(self) -> dict:
        fee_cols = [
            "interest_paid",
            "interest_paid_usd",
            "reserve_fee_usd",
            "liquidation_fee_usd",
        ]
        amounts = {
            prefix + name: self.one_of(None, 0.0, 0.125, 2.0)
            for name in fee_cols
            for prefix in ("", "cum_")
        }
        return rows.fee(
            *self.interval(), contract_address=self.choice(CONTRACTS)[1], **amounts
        )

    def account_interval(self) -> dict:
        if self.random() < 0.5:
            return rows.make_stake(
                *self.interval(),
                self.one_of(None, -1e-13, 1.0, 2.0),
                chain=self.one_of("bnb", "bnb", None),
            )
        blocks = {
            "block_number": self.one_of(None, 0, 10, 20),
            "next_update_block": self.one_of(None, 10, 20, 30),
        }
        return rows.make_emode(
            *self.interval(),
            self.one_of(None, 0, 1, 3),
            emode_flag=self.one_of(None, 0, 1),
            **blocks,
        )

    def account_event(self) -> dict:
        kind = (
            "multisig"
            if self.random() < 0.06
            else self.one_of("prime_mint", "prime_burn")
        )
        event_time = at(self.one_of(2, 31, 110, 121), self.one_of(1, 2))
        return rows.account_event(
            kind, self.choice(ACCOUNTS), event_time, evt_index=self.randrange(2)
        )
