"""PII formats: detection patterns, validation and format-preserving encryption for each type."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    flatten,
    floor,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from dealmart.llm.columns import let
from dealmart.llm.feistel import DomainFn, make_domain

Cipher = Callable[[Column, DomainFn], Column]
Rewrite = Callable[[Column, Cipher], Column]

_MIN_DATE = date(1900, 1, 1)
# The number of days from 1900 through 2099, factored into two dimensions.
_DAY_ROWS, _DAYS_PER_ROW = 17, 4297


@dataclass(frozen=True)
class PiiFormat:
    """A PII format defined by `pattern` and `is_valid`; `rewrite` maps one valid value to another."""

    kind: str
    pattern: str
    rewrite: Rewrite
    is_valid: Callable[[Column], Column] = isnotnull


def replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    """Replace regex matches using `replace_fn`, which maps the match array to a replacement array."""

    def interleave(matches: Column) -> Column:
        parts = zip_with(
            split(text, pattern), replace_fn(matches), lambda a, b: array(a, b)
        )
        return when(size(matches) > 0, concat_ws("", flatten(parts))).otherwise(text)

    return let(regexp_extract_all(text, lit(pattern), 0), interleave)


def _char_class_domain(code: Column, _: Column) -> Column:
    return (
        when(code <= ord("9"), make_domain(ord("0"), ord("9")))
        .when(code <= ord("Z"), make_domain(ord("A"), ord("Z")))
        .otherwise(make_domain(ord("a"), ord("z")))
    )


def _encrypt_alphanumerics(
    text: Column, cipher: Cipher, domain_fn: DomainFn = _char_class_domain
) -> Column:
    """Encrypt ASCII digits and letters, preserving character class, case and all other characters."""

    def encrypt_chars(characters: Column) -> Column:
        codes = cipher(
            transform(characters, lambda character: F.ascii(character)), domain_fn
        )
        return transform(codes, lambda code: char(code))

    return replace_matches(text, "[0-9A-Za-z]", encrypt_chars)


def _make_group_rewriter(
    pattern: str, domain_fn: DomainFn = _char_class_domain
) -> Rewrite:
    """Return a rewriter that encrypts the second of the pattern's three capture groups."""

    def rewrite(value: Column, cipher: Cipher) -> Column:
        prefix, body, suffix = (
            regexp_extract(value, f"^{pattern}$", n) for n in (1, 2, 3)
        )
        return concat(prefix, _encrypt_alphanumerics(body, cipher, domain_fn), suffix)

    return rewrite


def _drop_last_char(value: Column) -> Column:
    return left(value, length(value) - 1)


def _append_luhn_digit(payload: Column) -> Column:
    digits = reverse(regexp_extract_all(payload, lit(r"\d"), 0).cast("array<int>"))
    weighted = transform(digits, lambda digit, place: digit * (2 - place % 2))
    total = aggregate(
        weighted, lit(0), lambda acc, x: acc + x % 10 + (x > 9).cast("int")
    )
    return concat(payload, pmod(-total, lit(10)))


def _rewrite_card(value: Column, cipher: Cipher) -> Column:
    """Encrypt a card number, preserving the leading network digit and recomputing the check digit."""
    return let(
        _make_group_rewriter("(.)(.*)()")(_drop_last_char(value), cipher),
        _append_luhn_digit,
    )


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return concat(remainder, conv(character, 36, 10)).cast("int") % 97

    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    check_digits = 98 - aggregate(characters, lit(0), update_mod97)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _rewrite_iban(value: Column, cipher: Cipher) -> Column:
    account = _encrypt_alphanumerics(substr(value, lit(5)), cipher)
    return let(account, lambda encrypted: _build_iban(left(value, lit(2)), encrypted))


def _rewrite_ip_address(value: Column, cipher: Cipher) -> Column:
    def same_length_domain(octet: Column, _: Column) -> Column:
        short_domain = when(octet < 10, make_domain(0, 9)).when(
            octet < 100, make_domain(10, 99)
        )
        return short_domain.otherwise(make_domain(100, 255))

    return concat_ws(
        ".", cipher(split(value, r"\."), same_length_domain).cast("array<string>")
    )


def _rewrite_social_security(value: Column, cipher: Cipher) -> Column:
    """Encrypt an SSN. Valid areas are 1-899 except 666, so higher areas shift down while permuted."""

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        )

    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    domains = array(make_domain(1, 898), make_domain(1, 99), make_domain(1, 9999))
    numbers = array(area - (area > 666).cast("int"), group, serial)
    return let(cipher(numbers, lambda _, place: domains[place]), format_ssn)


def _area_code_domain(code: Column, place: Column) -> Column:
    """Return a digit domain that preserves whether an area code is diallable (starts with 2-9)."""
    leading_domain = when(code < ord("2"), make_domain(ord("0"), ord("1"))).otherwise(
        make_domain(ord("2"), ord("9"))
    )
    return when(place == 0, leading_domain).otherwise(_char_class_domain(code, place))


def make_date_format(layout: str) -> PiiFormat:
    """Build a format for valid dates in 1900-2099 from a layout of `yyyy`, `MM`, `dd` and separators."""

    def parse_date(value: Column) -> Column:
        parts = (
            substring(value, layout.index(x) + 1, len(x)) for x in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *parts).try_cast("date")

    def format_date(coords: Column) -> Column:
        day = date_add(
            lit(_MIN_DATE), (coords[0] * _DAYS_PER_ROW + coords[1]).cast("int")
        )
        template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        return regexp_replace(day.cast("string"), r"(\d+)-(\d+)-(\d+)", template)

    def rewrite(value: Column, cipher: Cipher) -> Column:
        day_offset = date_diff(parse_date(value), lit(_MIN_DATE))
        coords = array(floor(day_offset / _DAYS_PER_ROW), day_offset % _DAYS_PER_ROW)
        domains = array(
            make_domain(0, _DAY_ROWS - 1), make_domain(0, _DAYS_PER_ROW - 1)
        )
        return let(cipher(coords, lambda _, place: domains[place]), format_date)

    pattern = layout.replace(".", r"\.").replace("dd", r"\d\d").replace("MM", r"\d\d")
    pattern = pattern.replace("yyyy", r"(?:19|20)\d\d")
    return PiiFormat(
        "date", pattern, rewrite, lambda value: parse_date(value).isNotNull()
    )


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?["']?|["']?: ?["'])"""
)

# If multiple formats match at the same position, the first one listed takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _make_group_rewriter(r"()(.*)(\.\w+)"),
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _rewrite_card,
        lambda value: value == _append_luhn_digit(_drop_last_char(value)),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)",
        _rewrite_iban,
        lambda value: value == _build_iban(left(value, lit(2)), substr(value, lit(5))),
    ),
    PiiFormat(
        "ssn",
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}",
        _rewrite_social_security,
    ),
    PiiFormat(
        "ip", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _rewrite_ip_address
    ),
    PiiFormat(
        "phone",
        r"\+1[2-9]\d{9}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",
        _make_group_rewriter(r"(\+?1?)(.*)()", _area_code_domain),
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ ()-]{0,2}\d){7,14}(?!\.\d)",
        _make_group_rewriter(r"(\+\d\d?)(.*)()"),
    ),
    make_date_format("yyyy-MM-dd"),
    make_date_format("dd.MM.yyyy"),
    make_date_format("MM/dd/yyyy"),
    PiiFormat(
        "secret",
        r"A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}",
        _make_group_rewriter("(.{4})(.*)()"),
    ),
    PiiFormat(
        "secret",
        _SECRET_NAME + r"[!#-&(-~]{6,}+",
        _make_group_rewriter(f"({_SECRET_NAME})(.*)()"),
    ),
)
