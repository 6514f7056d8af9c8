"""Base58Check round trips: encoded payloads validate, altered ones do not."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from base58_encoding import encode_check
from ledgerflow.functions import base58check
from ledgerflow.functions.base58check import ALPHABET, is_valid_address


payloads = st.builds(lambda z, b: b"\x00" * z + b, st.integers(0, 3), st.binary(max_size=40))


@settings(max_examples=300, deadline=None)
@given(payloads)
def test_encoded_payloads_validate(payload):
    address = encode_check(payload)
    assert is_valid_address(address)
    assert is_valid_address(address + " \n\t")
    assert not is_valid_address(" " + address)


@settings(max_examples=300, deadline=None)
@given(payloads, st.integers(min_value=0), st.integers(1, 57))
def test_one_changed_character_fails(payload, where, shift):
    address = encode_check(payload)
    i = where % len(address)
    changed = address[:i] + ALPHABET[(ALPHABET.index(address[i]) + shift) % 58] + address[i + 1:]
    # A change that keeps the checksum right has probability 2**-32 per case.
    assert not is_valid_address(changed)


def test_lists_keep_valid_addresses_and_check_each_once(monkeypatch):
    good, other = encode_check(b"\x00" * 21), encode_check(b"\x05" * 21)
    lists = [[other], [good, None, "", good + "x", other], None, [], [good, good + " "], [None]]
    checked = []
    monkeypatch.setattr(base58check, "is_valid_address", lambda a: checked.append(a) or is_valid_address(a))
    # A slice, since Arrow hands over parts of larger arrays too.
    got = base58check.keep_valid_addresses.func(pa.array(lists, pa.list_(pa.string())).slice(1))
    assert got.to_pylist() == [[good, other], [], [], [good, good + " "], []]
    assert len(checked) == len(set(checked))
