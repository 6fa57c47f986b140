"""Pseudonymisation of direct identifiers before data is shared."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, sha2, unhex

from tamis.operators.lookup import join_lookup
from tamis.sources.tables import create_small_dataframe

# The block size of SHA-256, and the inner and outer key pads of RFC 2104.
_BLOCK_BYTES = 64
_KEY_PADS = (0x36, 0x5C)


def pseudonymise(df: DataFrame, id_column: str, secret: str) -> DataFrame:
    """Replace ``id_column`` with ``pseudonym``, its hex-encoded HMAC-SHA-256 keyed by ``secret``.

    The keys are joined in as data rather than used as literals to keep them out of plans and logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a non-empty secret")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_keys = [
        bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        for pad in _KEY_PADS
    ]
    keys_df = create_small_dataframe(
        df.sparkSession, [padded_keys], "_inner binary, _outer binary"
    )

    message = col(id_column).cast("string").cast("binary")
    inner_hash = unhex(sha2(concat("_inner", message), 256))
    pseudonym = sha2(concat("_outer", inner_hash), 256).alias("pseudonym")
    return join_lookup(df, keys_df, []).select(pseudonym, *df.drop(id_column).columns)
