"""PII formats: the regex, validation and format-preserving permutation for each type.

Each format's `permute` function returns a pseudonym in the original format, or None if the text fails validation.
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from typing import NamedTuple

from tillcast.llm.feistel import Feistel

MONTHS = "January February March April May June July August September October November December".split()
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_MONTH_NAME = "|".join([*MONTHS, *(name[:3] for name in MONTHS)])
_DATE_PATTERNS = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
        r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
        r"(?P<day>(?P<no_month>1[3-9]|[23]\d))[-/](?P<month>\d\d?)[-/](?P<year>\d{4})",
        r"(?P<month>\d\d?)[-/](?P<day>\d\d?)[-/](?P<year>\d{4})",
        rf"(?P<day>\d\d?) (?P<month>{_MONTH_NAME}) (?P<year>\d{{4}})",
        rf"(?P<month>{_MONTH_NAME}) (?P<day>\d\d?), (?P<year>\d{{4}})",
    )
]
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED[:-1].upper() + "ẞ",
)
_LETTERS = "".join(_ALPHABETS)
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


class Format(NamedTuple):
    pattern: str
    permute: Callable[[str, Feistel], str | None]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _replace_digits(text: str, digits: Iterable) -> str:
    digit_iter = iter(digits)
    return "".join(str(next(digit_iter)) if char.isdigit() else char for char in text)


def _luhn_digit(digits: list[int]) -> int:
    return (
        -sum(
            sum(divmod(digit * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _permute_card(text: str, cipher: Feistel) -> str | None:
    """Permute a card number, preserving the first digit (issuer category) and recomputing the Luhn check digit."""
    first_digit, *account, check_digit = _extract_digits(text)
    if check_digit != _luhn_digit([first_digit, *account]):
        return None
    digits = [
        first_digit,
        *cipher.permute_digits(account, [10] * len(account), f"card {first_digit}"),
    ]
    return _replace_digits(text, [*digits, _luhn_digit(digits)])


def _iban_check_digits(text: str) -> str:
    rearranged = text[4:].replace(" ", "") + text[:2] + "00"
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02}"


def _permute_iban(text: str, cipher: Feistel) -> str | None:
    """Permute an IBAN, preserving the country code and other letters and recomputing both check digits."""
    if text[2:4] != _iban_check_digits(text):
        return None
    digits = _extract_digits(text[4:])
    account = _replace_digits(
        text[4:], cipher.permute_digits(digits, [10] * len(digits), f"iban {text[:2]}")
    )
    return text[:2] + _iban_check_digits(text[:4] + account) + account


def _permute_ssn(text: str, cipher: Feistel) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area not in _SSN_AREAS or not group or not serial:
        return None
    ranks = [_SSN_AREAS.index(area), group - 1, serial - 1]
    area, group, serial = cipher.permute_digits(
        ranks, [len(_SSN_AREAS), 99, 9999], "ssn"
    )
    return f"{_SSN_AREAS[area]:03}-{group + 1:02}-{serial + 1:04}"


def _permute_phone(text: str, cipher: Feistel) -> str | None:
    """Permute a phone number. Numbers outside North America keep their first three digits.

    A valid North American area code starts with 2-9, as does its pseudonym. A number with an invalid area code is
    accepted only if it has a plus sign or parentheses, and is mapped to another invalid area code.
    """
    digits = _extract_digits(text)
    if text.startswith("+") and digits[0] != 1:
        prefix, rest = digits[:3], digits[3:]
        return _replace_digits(
            text,
            prefix + cipher.permute_digits(rest, [10] * len(rest), f"phone {prefix}"),
        )
    first_digit, *rest = digits[-10:]
    if first_digit < 2 and not {"+", "("} & set(text):
        return None
    domain = range(2) if first_digit < 2 else range(2, 10)
    first_digit, *rest = cipher.permute_digits(
        [domain.index(first_digit), *rest], [len(domain)] + [10] * 9, "phone"
    )
    return _replace_digits(text, [*digits[:-10], domain[first_digit], *rest])


def _permute_ipv4(text: str, cipher: Feistel) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = text.split(".")
    domains = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(
        int(octet) not in domain for octet, domain in zip(octets, domains, strict=True)
    ):
        return None
    ranks, radices = [
        domain.index(int(octet)) for octet, domain in zip(octets, domains, strict=True)
    ], [*map(len, domains)]
    ranks = cipher.permute_digits(ranks, radices, f"ipv4 {radices}")
    return ".".join(
        str(domain[rank]) for domain, rank in zip(domains, ranks, strict=True)
    )


def _permute_day(day: date, cipher: Feistel) -> date:
    return FIRST_DAY + timedelta(
        cipher.permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
    )


def _permute_date(text: str, cipher: Feistel) -> str | None:
    """Permute a date, using the same pseudonym in every format that can represent it.

    Dot-separated dates are day-first. Slash- and dash-separated dates are month-first unless the first number exceeds
    12. In that case, cycle-walk until the day exceeds 12 again so that the result still parses as day-first.
    """
    parts = next(
        match for pattern in _DATE_PATTERNS if (match := pattern.fullmatch(text))
    )
    has_month_name = parts["month"].isalpha()
    month = (
        [name[:3] for name in MONTHS].index(parts["month"][:3]) + 1
        if has_month_name
        else int(parts["month"])
    )
    try:
        day = date(int(parts["year"]), month, int(parts["day"]))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = _permute_day(day, cipher)
    while "no_month" in parts.groupdict() and day.day <= len(MONTHS):
        day = _permute_day(day, cipher)
    is_padded = (
        parts["day"][0] == "0"
        or not has_month_name
        and len(parts["day"] + parts["month"]) == 4
    )
    fields = {
        name: str(getattr(day, name)).zfill(1 + is_padded)
        for name in ("year", "month", "day")
    }
    if has_month_name:
        fields["month"] = MONTHS[day.month - 1][
            : None if parts["month"] in MONTHS else 3
        ]
    for name in sorted(fields, key=parts.start, reverse=True):
        text = text[: parts.start(name)] + fields[name] + text[parts.end(name) :]
    return text


def _permute_email(text: str, cipher: Feistel) -> str:
    """Permute an email address, preserving character classes, case, punctuation and the top-level domain."""
    prefix, _, tld = text.rpartition(".")
    alphabets = {
        i: alphabet
        for i, char in enumerate(prefix)
        for alphabet in _ALPHABETS
        if char in alphabet
    }
    ranks, radices = [alphabet.index(prefix[i]) for i, alphabet in alphabets.items()], [
        *map(len, alphabets.values())
    ]
    ranks = dict(
        zip(
            alphabets,
            cipher.permute_digits(ranks, radices, f"email {tld.lower()}"),
            strict=True,
        )
    )
    return "".join(
        alphabets[i][ranks[i]] if i in ranks else char for i, char in enumerate(text)
    )


# In order of precedence. A match never begins or ends inside a word or a longer number.
FORMATS = {
    "email": Format(
        rf"[{_LETTERS}_.%+-]{{1,64}}+@(?:[{_LETTERS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _permute_email,
    ),
    "iban": Format(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: \d{4}){1,6}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "phone": Format(
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ -]?\d){7,14}",
        _permute_phone,
    ),
    "card": Format(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _permute_card
    ),
    "ssn": Format(r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ipv4": Format(r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "date": Format(
        "|".join(re.sub(r"\?P<\w+>", "?:", regex.pattern) for regex in _DATE_PATTERNS),
        _permute_date,
    ),
}
