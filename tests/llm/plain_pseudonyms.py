"""Pure-Python reference pseudonymizer. Only the PII format definitions come from the library."""

import ipaddress
from contextlib import suppress
from datetime import date, timedelta
from hashlib import sha256

import regex
from xxhash import xxh64_intdigest

from shoplens.llm import pii
from shoplens.llm.pii_formats import (
    HIGH_CONFIDENCE_PII_TYPES,
    LIKELY_PII_TYPES,
    MONTH_NAMES,
)

# Maps the start date of each era to two radices whose product is its length in days.
ERAS = {
    date(2100, 1, 1): (195, 14797),
    date(1900, 1, 1): (17, 4297),
    date(1, 1, 1): (745, 931),
}


def reference_pseudonymize(text, secret):
    """Return the pseudonymized text and the PII type of each replaced value."""
    matches, start = [], 0
    for confident_match in scan(text, 0, len(text), HIGH_CONFIDENCE_PII_TYPES, secret):
        matches += [
            *scan(text, start, confident_match[0], LIKELY_PII_TYPES, secret),
            confident_match,
        ]
        start = confident_match[1]
    matches += scan(text, start, len(text), LIKELY_PII_TYPES, secret)
    text = scramble_residual_chars(text, matches, secret)
    for start, stop, _, pseudonym in reversed(matches):
        text = text[:start] + pseudonym + text[stop:]
    return text, [type_name for _, _, type_name, _ in matches]


def scramble_residual_chars(text, selected_matches, secret):
    """Scramble characters that are in a high-confidence match but not in any selected match."""

    def get_positions(matches):
        return {pos for start, stop, *_ in matches for pos in range(start, stop)}

    confident_matches = scan(
        text, 0, len(text), HIGH_CONFIDENCE_PII_TYPES, secret, overlapping=True
    )
    residual_positions = get_positions(confident_matches) - get_positions(
        selected_matches
    )
    residual_text = "".join(
        char if pos in residual_positions else " " for pos, char in enumerate(text)
    )
    key = sha256(f"remains|{secret}".encode()).hexdigest()
    for token in regex.finditer(r"[0-9A-Za-z]+|[\p{L}\p{N}]", residual_text):
        text = (
            text[: token.start()] + scramble_text(token[0], key) + text[token.end() :]
        )
    return text


def scan(text, start, stop, pii_types, secret, overlapping=False):
    patterns = [
        (pii_type.name, regex.compile(f"{pii.START}(?:{pattern}){pii.END}"))
        for pii_type in pii_types
        for pattern in pii_type.layouts
    ]
    while start < stop:
        for type_name, pattern in patterns:
            if match := pattern.match(text, start, stop):
                key = sha256(f"{type_name}|{secret}".encode()).hexdigest()
                if pseudonym := PSEUDONYMIZERS[type_name](match[0], key):
                    yield start, match.end(), type_name, pseudonym
                    start = start if overlapping else match.end() - 1
                    break
        start += 1


def feistel_permute(digits, radices, key):
    digits = list(digits)
    for round_num in range(1, 11):
        fields = [key, len(digits), round_num, *digits[(round_num + 1) % 2 :: 2]]
        seed = xxh64_intdigest(
            sha256("|".join(map(str, fields)).encode()).hexdigest().encode(), 42
        )
        for pos in range(round_num % 2, len(digits), 2):
            unsigned_hash = xxh64_intdigest(pos.to_bytes(4, "little"), seed)
            shift = (unsigned_hash - (unsigned_hash >> 63 << 64)) >> 1
            digits[pos] = (digits[pos] + shift) % radices[pos]
    return digits


def scramble_text(text, key):
    alnum_chars = [char for char in text if char.isalnum()]
    digits = [
        int(char) if char.isdigit() else (ord(char.lower()) - 97) % 26
        for char in alnum_chars
    ]
    non_ascii = "".join(char for char in text.lower() if not char.isascii())
    permuted = iter(
        feistel_permute(
            digits,
            [10 if char.isdigit() else 26 for char in alnum_chars],
            key + non_ascii,
        )
    )

    def replace_char(char):
        base_char = "0" if char.isdigit() else "A" if char.isupper() else "a"
        return chr(ord(base_char) + next(permuted))

    return "".join(replace_char(char) if char.isalnum() else char for char in text)


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(regex.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def email(value, key):
    prefix, tld = value.rsplit(".", 1)
    return f"{scramble_text(prefix, key)}.{tld}"


def access_key(value, key):
    if prefix := regex.match("AKIA|gh._|sk-", value):
        return prefix[0] + scramble_text(value[prefix.end() :], key)
    if value.isdigit() or value.isalpha():
        return None
    digits = feistel_permute([int(char, 16) for char in value], [16] * len(value), key)
    return "".join(format(digit, "X" if value.isupper() else "x") for digit in digits)


def iban(value, key):
    account = scramble_text(value[4:], key)
    candidates = (
        f"{value[:2]}{check_digits:02}{account}" for check_digits in range(2, 99)
    )
    return passes_mod_97(value) and next(filter(passes_mod_97, candidates))


def card(value, key):
    if not passes_luhn(value):
        return None
    payload = value[0] + scramble_text(value[1:-1], key)
    return next(
        filter(passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10)))
    )


def ssn(value, key):
    valid_areas = [area for area in range(1, 900) if area != 666]
    area, group, serial = map(int, value.split("-"))
    if area not in valid_areas or not group or not serial:
        return None
    area, group, serial = feistel_permute(
        [valid_areas.index(area), group - 1, serial - 1], [898, 99, 9999], key
    )
    return f"{valid_areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def phone(value, key):
    prefix_len = (
        0
        if value[0] != "+"
        else 2 if value[1] in "17" else 3 if value[2].isdigit() else 0
    )
    return value[:prefix_len] + scramble_text(value[prefix_len:], key)


def ip(value, key):
    try:
        address = ipaddress.ip_address(value)
    except ValueError:
        octets = value.split(".")
        if len(octets) != 4 or max(map(int, octets)) > 255:
            return None
        address = ipaddress.ip_address(bytes(map(int, octets)))
    if address.version == 4:
        return ".".join(map(str, feistel_permute(address.packed, [256] * 4, key)))
    if not regex.search(r"\d", value):
        return None
    first_group, *other_groups = address.exploded.split(":")
    permuted_groups = feistel_permute(
        [int(group, 16) for group in other_groups], [65536] * 7, key
    )
    return ":".join([first_group, *(f"{group:x}" for group in permuted_groups)])


def day(value, key):
    fields = regex.findall(r"\w+", value)
    month_numbers = {
        name[:3].lower(): number for number, name in enumerate(MONTH_NAMES, 1)
    }
    field_orders = (
        ["ymd"]
        if value[:4].isdigit()
        else ["dmy", "mdy"] if "." in value else ["mdy", "dmy"]
    )
    for field_order in field_orders:
        parts = dict(zip(field_order, fields))
        with suppress(ValueError):
            month = month_numbers.get(parts["m"][:3].lower()) or int(parts["m"])
            parsed_date = date(int(parts["y"]), month, int(parts["d"].rstrip("stndrh")))
            break
    else:
        return None
    era_start, (high_radix, low_radix) = next(
        era for era in ERAS.items() if era[0] <= parsed_date
    )
    high, low = feistel_permute(
        divmod((parsed_date - era_start).days, low_radix), [high_radix, low_radix], key
    )
    new_date = era_start + timedelta(high * low_radix + low)

    def format_field(field_type, field):
        if field_type == "y":
            return f"{new_date.year:04}"
        if field.isdigit():
            is_padded = field[0] == "0" or (
                " " not in value and min(map(len, fields)) > 1
            )
            return str(new_date.month if field_type == "m" else new_date.day).zfill(
                2 * is_padded
            )
        if field_type == "d":
            ordinal_suffixes = {
                1: "st",
                2: "nd",
                3: "rd",
                21: "st",
                22: "nd",
                23: "rd",
                31: "st",
            }
            return f"{new_date.day}{ordinal_suffixes.get(new_date.day, 'th')}"
        name = MONTH_NAMES[new_date.month - 1][
            : 3 if len(field) == 3 or field.lower() == "sept" else None
        ]
        return (
            name.upper()
            if field.isupper()
            else name.lower() if field.islower() else name
        )

    replacements = map(format_field, field_order, fields)
    return regex.sub(r"\w+", lambda _: next(replacements), value)


PSEUDONYMIZERS = {
    "email": email,
    "key": access_key,
    "iban": iban,
    "card": card,
    "ssn": ssn,
    "phone": phone,
    "ip": ip,
    "date": day,
}
