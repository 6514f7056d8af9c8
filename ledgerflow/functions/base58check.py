"""Base58Check address validation, vectorized for Spark.

An address is valid when, after removing trailing white space, the text is
non-empty ASCII over the 58-letter alphabet (no ``0``, ``O``, ``I`` or
``l``); each leading ``1`` stands for a zero byte and the rest is a
big-endian base-58 number; and the last four bytes of the decoded bytes
equal the first four of SHA-256 applied twice to the bytes before them.
Leading white space makes an address invalid. Only the checksum is tested:
no version byte or length rule, so ``bc1...`` (Bech32) strings are invalid.

Base-58 needs arbitrary-precision integers (a 25-byte address is a ~200-bit
number, beyond ``conv`` and 38-digit decimals), so the check is a small
Python helper run through Arrow-batched UDFs. Callers validate
*distinct* addresses where they can; the UDFs also memoize per worker
because a few exchange addresses recur very often.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Bitcoin base-58 alphabet, in digit order 0..57.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_DIGIT = {ch: i for i, ch in enumerate(ALPHABET)}


@functools.lru_cache(maxsize=1 << 18)
def is_valid_address(text: str | None) -> bool:
    """Whether ``text`` passes Base58Check (see the module docstring)."""
    if text is None:
        return False
    s = text.rstrip()
    if not s or not s.isascii():
        return False
    number = 0
    for ch in s:
        digit = _DIGIT.get(ch)
        if digit is None:
            return False
        number = number * 58 + digit
    zeros = len(s) - len(s.lstrip("1"))
    raw = b"\x00" * zeros + (number.to_bytes((number.bit_length() + 7) // 8, "big") if number else b"")
    if len(raw) < 4:
        return False
    payload, checksum = raw[:-4], raw[-4:]
    return hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4] == checksum


@F.pandas_udf(T.BooleanType())
def address_is_valid(addresses: pd.Series) -> pd.Series:
    """Vectorized :func:`is_valid_address` over a column of strings."""
    return addresses.map(is_valid_address).astype(bool)


@F.arrow_udf(T.ArrayType(T.StringType()))
def keep_valid_addresses(lists: pa.Array) -> pa.Array:
    """Keep the valid addresses of each array, in order, repeats included.

    NULL arrays come back empty. Each distinct address of a batch is checked once, and
    the lists are cut without making Python objects of their entries.
    """
    entries = lists.flatten()
    coded = entries.dictionary_encode()
    valid = pa.array([is_valid_address(a) for a in coded.dictionary.to_pylist()], pa.bool_())
    keep = valid.take(coded.indices).fill_null(False)
    # Entries before each list's end, then how many of these are kept.
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    n_kept = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])
    offsets = pa.array(n_kept[np.concatenate([[0], ends]).astype("int64")], pa.int32())
    return pa.ListArray.from_arrays(offsets, entries.filter(keep))
