"""PII type definitions: regex patterns, validation and format-preserving permutations.

A value is parsed into a list of mixed-radix digits. A keyed Feistel network permutes that list, and
the result is written back in the original format, with recomputed check digits.

The functions in this module build SQL strings, in which ``value`` refers to the matched text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import isqrt

from shoplens.llm.sql_arrays import let_sql, replace_matches_sql

FEISTEL_PASSES = 10

# Dates are permuted within their year range, so that recent dates stay plausible.
YEAR_RANGES = ((1, 1899), (1900, 2099), (2100, 9999))
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# An SSN has an area number from 1 to 899 (excluding 666), and group and serial numbers from 1.
SSN_RADICES = (898, 99, 9999)
UNUSED_SSN_AREA = 666

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
TOKEN_PATTERN = f"[0-9A-Za-z]+|{ALPHANUMERIC_PATTERN}"
EMAIL_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"
KEY_PREFIX_PATTERN = r"AKIA|gh[pousr]_|sk-"
HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
DATE_FIELD_PATTERN = "[0-9A-Za-z]+"


@dataclass(frozen=True)
class PiiType:
    """Detection and pseudonymization rules for one type of PII.

    ``layouts`` are regular expressions, tried in order. ``is_valid`` is a SQL predicate on a match.
    ``pseudonym`` takes the key as a SQL expression and returns SQL that pseudonymizes a valid match.
    """

    name: str
    layouts: tuple[str, ...]
    pseudonym: Callable[[str], str]
    is_valid: str = "true"


def feistel_permute(digits: str, radices: str, key: str) -> str:
    """Build SQL for a keyed permutation of an array of digits, each less than its radix.

    Rounds alternate between the even and odd positions. Each round shifts one half by a keyed hash
    of the other. This is invertible, so distinct inputs never collide.
    """
    fixed_half = "filter(state, (digit, place) -> (place + pass) % 2 = 1)"
    seed = f"sha2(concat_ws('|', {key}, size(state), pass, CAST({fixed_half} AS array<string>)), 256)"
    shifted_digit = "pmod(digit + shiftright(xxhash64(seed, place), 1), radices[place])"
    next_state = f"transform(state, (digit, place) -> if((place + pass) % 2 = 1, digit, {shifted_digit}))"
    round_fn = f"(state, pass) -> {let_sql(next_state, seed=seed)}"
    initial_state = f"CAST({digits} AS array<bigint>)"
    return let_sql(
        f"aggregate(sequence(1, {FEISTEL_PASSES}), {initial_state}, {round_fn})",
        radices=radices,
    )


def scramble_tokens(text: str, key: str) -> str:
    """Build SQL that permutes each alphanumeric token independently, for text of unknown format."""
    tokens = f"regexp_extract_all(remains, r'{TOKEN_PATTERN}', 0)"
    permuted = f"transform({tokens}, token -> {_scramble('token', key)})"
    return let_sql(
        replace_matches_sql("remains", TOKEN_PATTERN, permuted), remains=text
    )


def _scramble(text: str, key: str) -> str:
    """Build SQL that maps digits to digits and letters to letters, preserving case and format.

    Case and separators do not affect the permutation. Non-ASCII letters are mapped to a-z and mixed
    into the key, so values that differ only in those letters collide only by chance.
    """
    non_ascii = r"regexp_replace(lower(plain), r'[\x00-\x7F]', '')"
    digit = "if(symbol <= '9', ascii(symbol) - 48, pmod(ascii(lower(symbol)) - 97, 26))"
    permuted = feistel_permute(
        f"transform(symbols, symbol -> {digit})",
        "transform(symbols, symbol -> if(symbol <= '9', 10, 26))",
        f"concat({key}, {non_ascii})",
    )
    ascii_offset = "CASE WHEN symbol <= '9' THEN 48 WHEN symbol = lower(symbol) THEN 97 ELSE 65 END"
    replacements = (
        f"zip_with(symbols, {permuted}, (symbol, digit) -> chr(digit + {ascii_offset}))"
    )
    symbols = f"regexp_extract_all(plain, r'{ALPHANUMERIC_PATTERN}', 0)"
    return let_sql(
        replace_matches_sql("plain", ALPHANUMERIC_PATTERN, replacements),
        plain=text,
        symbols=symbols,
    )


def _pseudonymize_email(key: str) -> str:
    """Scramble an email address, preserving its top-level domain."""
    tld = r"regexp_extract(value, r'\.[^.]+$', 0)"
    without_tld = r"regexp_replace(value, r'\.[^.]+$', '')"
    return f"concat({_scramble(without_tld, key)}, {tld})"


def _pseudonymize_hex_key(key: str) -> str:
    """Permute a long hexadecimal string, such as an access token."""
    digits = "transform(split(value, ''), symbol -> int(conv(symbol, 16, 10)))"
    permuted = feistel_permute(digits, "array_repeat(16, length(value))", key)
    hex_string = f"array_join(transform({permuted}, digit -> hex(digit)), '')"
    return let_sql("if(value = upper(value), new, lower(new))", new=hex_string)


def _scramble_after_prefix(key: str, prefix: str) -> str:
    """Scramble a value, preserving a prefix such as a country code or key type."""
    suffix = f"regexp_replace(value, r'^(?:{prefix})', '')"
    return (
        f"concat(regexp_extract(value, r'^(?:{prefix})', 0), {_scramble(suffix, key)})"
    )


def _pseudonymize_iban(key: str) -> str:
    """Scramble an IBAN, preserving the country code and recomputing the check digits."""
    check_digits = "98 - " + _mod_97("concat(account, left(value, 2), '00')")
    iban = f"concat(left(value, 2), lpad(string({check_digits}), 2, '0'), account)"
    return let_sql(iban, account=_scramble("substr(value, 5)", key))


def _build_iban_pattern() -> str:
    """Build a regex that ends an IBAN at its country's length, regardless of what follows."""
    patterns_by_length = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return rf"(?=[A-Za-z]{{2}}\d)(?i:{'|'.join(patterns_by_length)})"


def _mod_97(text: str) -> str:
    step = "(rest * if(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate(regexp_extract_all({text}, '[0-9A-Za-z]', 0), 0, (rest, symbol) -> {step})"


def _pseudonymize_card(key: str) -> str:
    """Scramble a card number, preserving the first (network) digit and recomputing the Luhn digit."""
    middle_digits = _scramble("substr(value, 2, length(value) - 2)", key)
    check_digit = "pmod(-" + _luhn_sum("concat(stem, '0')") + ", 10)"
    return let_sql(
        f"concat(stem, string({check_digit}))",
        stem=f"concat(left(value, 1), {middle_digits})",
    )


def _luhn_sum(text: str) -> str:
    digits = f"CAST(regexp_extract_all(reverse({text}), '[0-9]', 0) AS array<int>)"
    weighted = "if(place % 2 = 0, digit, 2 * digit % 10 + if(digit < 5, 0, 1))"
    return f"aggregate(transform({digits}, (digit, place) -> {weighted}), 0, (a, b) -> a + b)"


def _split_to_ints(separator: str) -> str:
    return f"CAST(split(value, '[{separator}]') AS array<int>)"


def _pseudonymize_ssn(key: str) -> str:
    """Permute an SSN within the set of valid SSNs."""
    digits = f"array(part[0] - if(part[0] > {UNUSED_SSN_AREA}, 2, 1), part[1] - 1, part[2] - 1)"
    area = f"new[0] + if(new[0] + 1 >= {UNUSED_SSN_AREA}, 2, 1)"
    return let_sql(
        f"format_string('%03d-%02d-%04d', {area}, new[1] + 1, new[2] + 1)",
        part=_split_to_ints("-"),
        new=feistel_permute(digits, f"array{SSN_RADICES}", key),
    )


def _pseudonymize_ipv4(key: str) -> str:
    """Permute an IPv4 address. Each octet stays below 256, but its number of digits may change."""
    permuted = feistel_permute(_split_to_ints("."), "array_repeat(256, 4)", key)
    return f"array_join(CAST({permuted} AS array<string>), '.')"


def _pseudonymize_ipv6(key: str) -> str:
    """Permute all but the first group, expanding the address so equivalent notations map alike."""
    zeros = f"repeat('0:', 8 - regexp_count(value, '{HEX_DIGIT_PATTERN}+'))"
    groups = f"regexp_extract_all(replace(value, '::', concat(':', {zeros})), '{HEX_DIGIT_PATTERN}+', 0)"
    digits = f"transform(slice({groups}, 2, 7), symbols -> int(conv(symbols, 16, 10)))"
    permuted = feistel_permute(digits, "array_repeat(65536, 7)", key)
    return f"lower(concat_ws(':', left(value, 4), transform({permuted}, digit -> hex(digit))))"


def _build_date_patterns() -> tuple[str, ...]:
    month_names = "|".join(
        dict.fromkeys([*MONTH_NAMES, "Sept", *(month[:3] for month in MONTH_NAMES)])
    )
    month = rf"(?=[A-Za-z]++\.?,?[ -]\d)(?i:{month_names})\.?"
    day = r"\d\d?(?:st|nd|rd|th)?"
    field_orders = ((r"\d{4}", r"\d\d?", r"\d\d?"), (r"\d\d?", r"\d\d?", r"\d{4}"))
    numeric = "|".join(
        separator.join(fields)
        for separator in ("-", "/", r"\.")
        for fields in field_orders
    )
    return (
        rf"(?=\d)(?:{numeric}|{day}[ -]{month},?[ -]\d{{4}})",
        rf"{month} {day},? \d{{4}}",
    )


def _with_parsed_date(body: str) -> str:
    """Build SQL that evaluates ``body`` with the date's ``fields`` and parsed ``reading`` in scope.

    ``reading`` is the first valid parse, with the date (``day``) and field order (``roles``), or
    null if there is none. Month-first is tried before day-first, except for dot-separated dates.
    """
    month_abbrs = f"array{tuple(month[:3].lower() for month in MONTH_NAMES)}"
    year, month, day = (
        f"fields[instr(roles, '{field_code}') - 1]" for field_code in "ymd"
    )
    month_from_name = f"string(array_position({month_abbrs}, lower(left({month}, 3))))"
    month, day = (
        f"if({month} < 'A', {month}, {month_from_name})",
        f"regexp_extract({day}, '[0-9]*', 0)",
    )
    parsed_date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    field_orders = (
        "CASE WHEN value RLIKE '^[0-9]{4}' THEN array('ymd')"
        " WHEN contains(value, '.') THEN array('dmy', 'mdy') ELSE array('mdy', 'dmy') END"
    )
    candidates = f"transform({field_orders}, roles -> struct(roles AS roles, {parsed_date} AS day))"
    return let_sql(
        body,
        fields=f"regexp_extract_all(value, '{DATE_FIELD_PATTERN}', 0)",
        reading=f"get(filter({candidates}, tried -> year(tried.day) > 0), 0)",
    )


def _pseudonymize_date(key: str) -> str:
    """Permute a date, mapping it to the same calendar day regardless of its format."""
    when_clauses = []
    for first_year, last_year in YEAR_RANGES:
        start_date = date(first_year, 1, 1)
        n_days = (date(last_year, 12, 31) - start_date).days + 1
        high_radix = max(
            factor for factor in range(1, isqrt(n_days) + 1) if n_days % factor == 0
        )
        range_struct = f"struct(DATE'{start_date}' AS first, {high_radix} AS high, {n_days // high_radix} AS low)"
        when_clauses.append(
            f"WHEN year(reading.day) <= {last_year} THEN {range_struct}"
        )
    is_padded = r"startswith(field, '0') OR NOT value RLIKE r'(?<!\d)\d(?!\d)| '"
    month_or_day = "if(role = 'm', month(moved), day(moved))"
    month_name = f"left(array{MONTH_NAMES}[month(moved) - 1], if(field RLIKE '(?i)^(...|sept)$', 3, 9))"
    preserve_case = "CASE field WHEN upper(field) THEN upper(name) WHEN lower(field) THEN lower(name)"
    ordinal_suffix_index = "if(day(moved) DIV 10 = 1, 0, least(day(moved) % 10, 4))"
    formatted_field = (
        "CASE WHEN role = 'y' THEN format_string('%04d', year(moved))"
        f" WHEN field RLIKE '[0-9]$' THEN format_string(if({is_padded}, '%02d', '%d'), {month_or_day})"
        f" WHEN role = 'm' THEN {let_sql(f'{preserve_case} ELSE name END', name=month_name)}"
        f" ELSE concat(string(day(moved)), array('th', 'st', 'nd', 'rd', 'th')[{ordinal_suffix_index}]) END"
    )
    replacements = f"zip_with(fields, split(reading.roles, ''), (field, role) -> {formatted_field})"
    pseudonym = let_sql(
        replace_matches_sql("value", DATE_FIELD_PATTERN, replacements),
        era=f"CASE {' '.join(when_clauses)} END",
        nth="datediff(reading.day, era.first)",
        new=feistel_permute(
            "array(nth DIV era.low, nth % era.low)", "array(era.high, era.low)", key
        ),
        moved="date_add(era.first, int(new[0] * era.low + new[1]))",
    )
    return _with_parsed_date(pseudonym)


# Types identified by a checksum or a distinctive marker.
HIGH_CONFIDENCE_PII_TYPES = (
    PiiType(
        "email",
        (
            rf"(?<!{EMAIL_CHAR_PATTERN}){EMAIL_CHAR_PATTERN}++@"
            r"(?:(?!\.\.)[\p{L}\p{N}.-])+\.[A-Za-z]{2,}+",
        ),
        _pseudonymize_email,
    ),
    PiiType(
        "key",
        (f"{HEX_DIGIT_PATTERN}{{32,}}+",),
        _pseudonymize_hex_key,
        "value RLIKE '[0-9]' AND value RLIKE '[A-Fa-f]'",
    ),
    PiiType(
        "key",
        (f"(?:{KEY_PREFIX_PATTERN})[0-9A-Za-z]{{16,}}+",),
        partial(_scramble_after_prefix, prefix=KEY_PREFIX_PATTERN),
    ),
    PiiType(
        "iban",
        (_build_iban_pattern(), r"[A-Z]{2}\d\d[0-9A-Z]{11,30}"),
        _pseudonymize_iban,
        f"{_mod_97('concat(substr(value, 5), left(value, 4))')} = 1",
    ),
    PiiType(
        "card",
        # Card numbers don't start with 19 or 20, so a preceding year is not matched as the first group.
        (
            r"(?<!\d\.)(?:\d{13,19}|(?!19|20)\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}))",
            r"(?<!\d\.)[3-6]\d{3}(?:[ -]\d{4}){2,3}[ -]\d{1,3}",
        ),
        _pseudonymize_card,
        f"{_luhn_sum('value')} % 10 = 0",
    ),
)

# Types identified only by format and range checks.
LIKELY_PII_TYPES = (
    PiiType(
        "ssn",
        (r"\d{3}-\d\d-\d{4}",),
        _pseudonymize_ssn,
        f"array_min({_split_to_ints('-')}) > 0 AND NOT value RLIKE '^(9|{UNUSED_SSN_AREA})'",
    ),
    PiiType(
        "phone",
        (
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9](?:[ -]?\(?\d\)?){7,14}(?![.:/-]\d)",
        ),
        partial(_scramble_after_prefix, prefix=r"\+[17]|\+\d\d"),
    ),
    PiiType(
        "ip",
        (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",),
        _pseudonymize_ipv4,
        f"array_max({_split_to_ints('.')}) < 256",
    ),
    PiiType(
        "ip",
        (
            rf"{HEX_DIGIT_PATTERN}{{4}}(?:::?{HEX_DIGIT_PATTERN}{{1,4}}){{1,7}}(?:::)?(?!\.\d)",
        ),
        _pseudonymize_ipv6,
        "value RLIKE '[0-9]'"
        f" AND regexp_count(value, '::') = int(regexp_count(value, '{HEX_DIGIT_PATTERN}+') < 8)",
    ),
    PiiType(
        "date",
        _build_date_patterns(),
        _pseudonymize_date,
        _with_parsed_date("reading IS NOT NULL"),
    ),
)
