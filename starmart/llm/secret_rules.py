"""Secret detection rules: keywords, regex patterns and checksum validators."""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0IOl")
# The Bech32 alphabet and generator, from BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Translation tables for keyword matching: lowercase the text, or map hex digits to "x" and other bytes to ".".
LOWER_CASE = bytes(range(256)).lower()
HEX_SHAPE = bytes(
    ord("x" if chr(byte) in "0123456789abcdef" else ".") for byte in range(256)
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Keywords are searched for in the text translated by ``view``, and ``pattern`` is matched ``lead`` characters
    after the start of each hit. Capture group 1 is the secret, and must pass ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    is_valid: Callable[[str], bool] = bool
    view: bytes = LOWER_CASE
    lead: int = 0


def _decode_digits(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Check that the last six characters are the base62-encoded CRC-32 of the preceding 30."""
    return _decode_digits(token[-6:], _BASE62) == zlib.crc32(token[-36:-6].encode())


def has_base58_check(token: str) -> bool:
    """Validate the Base58Check checksum: the last four bytes must be a prefix of the payload's double SHA-256."""
    value = _decode_digits(token, _BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_check(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_signed_header(token: str) -> bool:
    """Check that the JWT header decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        _min_length_validator(6),
    ),
    Rule(
        "access", ("akia",), re.compile(r"(AKIA[A-Z0-9]+)"), _min_length_validator(20)
    ),
    Rule("hex", ("." + "x" * 24,), re.compile(r"([0-9a-f]+)"), view=HEX_SHAPE, lead=1),
)

# Published secret formats, which are reported only if their checksum or structure is valid.
FORMAT_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"\b(gh[pousr]_[A-Za-z0-9]{36})\b"),
        has_crc32,
    ),
    Rule("npm_token", ("npm_",), re.compile(r"\b(npm_[A-Za-z0-9]{36})\b"), has_crc32),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        re.compile(rf"\b([xyz]prv[{_BASE58}]{{107}})\b"),
        has_base58_check,
    ),
    Rule(
        "age_key",
        ("age-secret-key-1",),
        re.compile(rf"\b(AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}})\b"),
        has_bech32_check,
    ),
    Rule(
        "web_token",
        ("eyj",),
        re.compile(r"(?<![\w-])(eyJ[\w-]++\.[\w-]++\.[\w-]{16,})"),
        has_signed_header,
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        re.compile(
            r"(-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{48,}+-----END \2-----)"
        ),
    ),
)

STANDARD_RULES = GENERIC_RULES + FORMAT_RULES
