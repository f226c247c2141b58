"""Reference data for PII detection and replacement: Java regexes, given names and alphabets."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Monika Olivia Patricia
        Priya Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Antonio Carlos Charles Daniel David Diego François George Hans Henry Ivan
        Jacques James Javier John José Joseph Juan Klaus Louis Lukas Michael Miguel Omar Paul Peter
        Pierre Richard Robert Stefan Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей
    """.split(),
    ("greek", "female"): "Άννα Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Honorifics that precede a person's name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
# Name suffixes that indicate gender.
GENDERED_SUFFIX = "[оеё]ва?|ина?|ский|ская|ος|ου|ης|ski|ska|ová|dóttir|[aoая]"

# (pattern, replacement characters) pairs; the first matching pattern applies. Digits come first,
# then each script's vowels and consonants, or its common letters. Other scripts fall back to Latin.
CHARACTER_CLASSES = (
    ("[0-9]", "0123456789"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկհմնպսվտր"),
    ("[აეიოუ]", "აეიოუ"),
    (r"\p{IsGeorgian}", "ბგდვზთკლმნრს"),
    (r"\p{IsArabic}", "ابتجحدرزسشعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילסעקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवशसह"),
    (r"\p{IsThai}", "กขคงจชดตทนบปพมยรลวส"),
    (r"\p{IsHangul}", "김이박최정민서준지현우영수진"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしたなまみ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシタナマミ"),
    (r"\p{IsHan}", "王李林周山田中川文明安平光英美春"),
    ("[aeiouyà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{L}", "bcdfghklmnprstvwz"),
)

# IBAN (ISO 13616) length by country code, for selected European countries.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "HU": 28,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
}

_IBAN = "|".join(
    rf"{code}\d\d(?: ?[A-Z\d]){{{size - 4}}}" for code, size in IBAN_LENGTHS.items()
)
_BYTE = r"\p{XDigit}{2}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\p{N}._%+-]{0,64}+@"
# Regexes for structured PII types, in order of precedence.
PII_PATTERNS = {
    "email": rf"[\p{{L}}\p{{N}}]{_MAILBOX}(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    "mac": (
        rf"(?={_BYTE}[:-])(?<!\b{_BYTE}[:-])"
        rf"{_BYTE}(?:(?::{_BYTE}){{5}}|(?:-{_BYTE}){{5}})(?![:-]{_BYTE}\b)"
    ),
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){8,11}"
    ),
}

_CAPITALISED = rf"\p{{Lu}}\p{{L}}{{1,40}}+(?!{_MAILBOX})"
_TRAILING_NAMES = rf"(?:[ -]{_CAPITALISED}){{1,3}}"
_PERSON = rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(ALL_GIVEN_NAMES)}){_TRAILING_NAMES}"
_ALPHANUMERIC_KINDS = ("email", "iban", "mac")
_ALPHANUMERIC_PATTERN = "|".join(PII_PATTERNS[kind] for kind in _ALPHANUMERIC_KINDS)
_NUMERIC_PATTERN = "|".join(
    pattern for kind, pattern in PII_PATTERNS.items() if kind not in _ALPHANUMERIC_KINDS
)


def _build_entity_pattern(name_pattern: str) -> str:
    alternatives = (
        rf"{_ALPHANUMERIC_PATTERN}|(?=[\d+(])(?:{_NUMERIC_PATTERN})|{name_pattern}"
    )
    return rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"


# Detection and replacement patterns. The replacement pattern also matches standalone names.
ENTITY_PATTERN = _build_entity_pattern(_PERSON)
REPLACEABLE_PATTERN = _build_entity_pattern(_CAPITALISED)
