"""Secret detection rules: keyword prefixes, regex patterns and checksum validators."""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable
from typing import NamedTuple

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# The Bech32 alphabet and checksum generator, from BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

MIN_HEX_DIGITS = 32


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    ``pattern`` is tried only at the start of a case-insensitive match for one of the lower-case
    ``keywords``. A rule without keywords is tried at the start of each run of at least
    ``MIN_HEX_DIGITS`` lower-case hex digits. Non-ASCII characters are replaced with '?' before
    matching. A match is reported only if ``is_valid`` accepts it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def has_crc32_suffix(match: re.Match) -> bool:
    """Return whether the ``check`` group is the base-62 CRC-32 of the ``body`` group."""
    return _decode_base_n(match["check"], _BASE62) == zlib.crc32(match["body"].encode())


def is_base58check(match: re.Match) -> bool:
    """Return whether the last four bytes match the start of the payload's double SHA-256."""
    value = _decode_base_n(match[0], _BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(match: re.Match) -> bool:
    """Return whether the match is a Bech32 string with a valid checksum."""
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits = [ord(c) >> 5 for c in prefix]
    low_bits = [ord(c) & 31 for c in prefix]
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32.index, data)):
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


def names_an_algorithm(match: re.Match) -> bool:
    """Return whether the ``header`` group decodes to a JWT header containing ``"alg"``."""
    header = match["header"]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


# Generic patterns, distinguished from ordinary text by length alone.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Rule("hex", (), r"[0-9a-f]+"),
)

# Published credential formats. If a format embeds a checksum, the checksum must be valid.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})",
        has_crc32_suffix,
    ),
    Rule(
        "npm",
        ("npm_",),
        r"npm_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})",
        has_crc32_suffix,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}",
        is_base58check,
    ),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        is_bech32,
    ),
    Rule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])(?P<header>eyJ[\w-]++)\.[\w-]++\.[\w-]{16,}",
        names_an_algorithm,
    ),
    Rule("slack", ("xoxb-", "xoxp-"), r"xox[bp]-\d{8,}-[A-Za-z0-9-]{16,}"),
    Rule("stripe", ("sk_live_", "rk_live_"), r"[sr]k_live_[A-Za-z0-9]{24,}"),
    Rule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z]{1,12} )?PRIVATE KEY-----(?:[^-]|-(?!----)){40,}+"
        r"-----END ([A-Z]{1,12} )?PRIVATE KEY-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES
