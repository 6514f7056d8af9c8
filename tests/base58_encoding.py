"""Base58Check encoding, only to make test inputs."""

import hashlib

from ledgerflow.functions.base58check import ALPHABET


def encode_check(payload: bytes) -> str:
    raw = payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    number = int.from_bytes(raw, "big")
    digits = ""
    while number:
        number, rest = divmod(number, 58)
        digits = ALPHABET[rest] + digits
    zeros = len(raw) - len(raw.lstrip(b"\x00"))
    return "1" * zeros + digits
