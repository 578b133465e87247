"""Binary encoding that halves the size of addresses and hashes. Shuffle compression cannot shrink random hex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_hex(rows: DataFrame, *names: str) -> DataFrame:
    """Encode string columns as binary. Anything but ``0x`` plus lowercase hex pairs is kept after a marker byte."""

    def pack_sql(name: str) -> str:
        hex_bytes = f"unhex(substr({name}, 3))"
        return f"if({name} = '0x' || lower(hex({hex_bytes})), X'00' || {hex_bytes}, X'01' || binary({name}))"

    return rows.withColumns({name: F.expr(pack_sql(name)) for name in names})


def unpack_hex(rows: DataFrame, *names: str) -> DataFrame:
    """Restore the original strings, hex or not, from columns encoded by ``pack_hex``."""

    def unpack_sql(name: str) -> str:
        return f"if(substr({name}, 1, 1) = X'00', '0x' || lower(hex(substr({name}, 2))), string(substr({name}, 2)))"

    return rows.withColumns({name: F.expr(unpack_sql(name)) for name in names})
